"""Copies of the raw tables that can be shared for testing.

Made-up values stand for people, mailboxes, cookies and sessions. They come from
a keyed hash, so equal originals stay equal in every table and all joins still
meet, but only the holder of the key can tell which original a value stands for.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import normalize_email, utrim
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.raw import SCHEMAS
from dimforge.sources.store import publish_table

#: The column of each table that holds emails. The customers' change log holds
#: them as the values of changes to the attribute `email`.
EMAIL_COLUMNS = {"raw_customers": "email", "raw_orders": "customer_email",
                 "raw_web_events": "customer_email", "raw_order_changes": "customer_email"}


def keyed_hash(key: str, value: Column) -> Column:
    """HMAC-SHA-256 of a text, in lower-case hex."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def unused_domain(w: Warehouse) -> str:
    """A mail domain that no raw table uses, also if some hold earlier copies."""
    changes = w.raw("raw_customer_changes").where("attribute = 'email'")
    emails = [w.raw(name).select(F.col(c).alias("email")) for name, c in EMAIL_COLUMNS.items()]
    emails += [changes.select(F.col(c).alias("email")) for c in ("old_value", "new_value")]
    number = F.regexp_extract(normalize_email("email"), r"@copy(\d{1,18})\.invalid$", 1)
    last = reduce(DataFrame.unionAll, emails).agg(F.max(number.try_cast("long"))).first()[0]
    return f"copy{(last or 0) + 1}.invalid"


def pseudonymized(w: Warehouse, key: str) -> dict[str, DataFrame]:
    """Every raw table, row by row, without personal data.

    Replaced are emails, names, and the ids of customers, visitors and sessions;
    page addresses lose their query. NULL and blank values stay, and so does
    white space around emails and customer ids.
    """
    domain = unused_domain(w)

    def short(kind: str, value: Column) -> Column:
        return F.left(keyed_hash(key, F.concat(F.lit(f"{kind}:"), value)), F.lit(32))

    # A trimmed value occurs once in the value itself; a blank one is not replaced.
    def email(c: str) -> Column:
        return F.replace(c, utrim(c), F.concat(short("email", normalize_email(c)), F.lit(f"@{domain}")))

    def crm_id(c: str) -> Column:
        return F.replace(c, utrim(c), F.concat(F.lit("CRM"), short("customer", utrim(c))))

    def unless_blank(c: str, new: Column) -> Column:
        return F.when(utrim(c) == "", F.col(c)).when(F.col(c).isNotNull(), new)

    def changed_email(c: str) -> Column:
        return F.when(F.col("attribute") == "email", email(c)).otherwise(F.col(c))

    new = {name: {c: email(c)} for name, c in EMAIL_COLUMNS.items()}
    # Namesakes get names of their own, as frequent names would give themselves away.
    name = F.concat(F.lit("Customer "), F.left(short("name", F.coalesce(utrim("crm_id"), F.lit(""))), F.lit(12)))
    new["raw_customers"] |= {"crm_id": crm_id("crm_id"), "full_name": unless_blank("full_name", name)}
    new["raw_tier_history"] = {"crm_id": crm_id("crm_id")}
    new["raw_customer_changes"] = {"crm_id": crm_id("crm_id"), "old_value": changed_email("old_value"),
                                   "new_value": changed_email("new_value")}
    new["raw_web_events"] |= {c: unless_blank(c, short("visit", F.col(c))) for c in ("anonymous_id", "session_id")}
    new["raw_web_events"]["page_url"] = F.substring_index("page_url", "?", 1)
    return {name: w.raw(name).withColumns(new[name]) for name in SCHEMAS}


def pseudonymize_tables(w: Warehouse, key: str, root: str) -> dict[str, DataFrame]:
    """Store the copy of each raw table as `<table>_pseudonymized`. The tables
    read stay as they are; the same tables and key give the same copies."""
    if not key:
        raise ValueError("an empty key would let anyone recompute the copies")
    return {name: publish_table(copy, f"{name}_pseudonymized", root)
            for name, copy in pseudonymized(w, key).items()}
