"""Column expressions shared by the models.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad through hair space block (U+2000-U+200A), line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Strip leading and trailing Unicode white space (not only spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_email(c) -> Column:
    """Email as matched across systems: Unicode-trimmed, then lower-cased.

    NULL stays NULL; a blank value becomes the empty string.
    """
    return F.lower(utrim(c))


def email_or_null(c) -> Column:
    """Normalized email with empty results turned into NULL."""
    e = normalize_email(c)
    return F.when(e != F.lit(""), e)


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the fields as text joined by '-'.

    Dates are written yyyy-MM-dd (Spark's default cast to string).
    NULL fields are written as the empty string.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def utc_date(c) -> Column:
    """Calendar date of an instant (the session zone is pinned to UTC)."""
    return _col(c).cast("date")


def date_key(d) -> Column:
    """Date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def month_start(d) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(_col(d), "month")


def sunday_week(d) -> Column:
    """Week of the year with weeks starting on Sunday; days before the
    year's first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def active_on(day, lo, hi) -> Column:
    """Closed interval test on days; a NULL upper bound is open."""
    day, lo, hi = _col(day), _col(lo), _col(hi)
    return (day >= lo) & (hi.isNull() | (day <= hi))


def neq_or_null(c, value) -> Column:
    """SQL `c != value`: false for NULL, case-sensitive (as a filter drops NULL)."""
    return _col(c) != F.lit(value)


def not_refunded(status="status") -> Column:
    """Orders kept by the revenue rollups: status not exactly 'refunded'
    (a NULL status is dropped, as SQL inequality is unknown for NULL)."""
    return _col(status) != F.lit("refunded")


def money(column: str | Column) -> Column:
    """An amount as an exact decimal. Amounts have two decimals at most, so
    sums of any length stay exact; cast to double only for output."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(28,2)")
