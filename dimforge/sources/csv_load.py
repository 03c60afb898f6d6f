"""Load CSV exports of the sources into raw tables.

Each source folder holds UTF-8 CSV files with a header row; NULL is an
empty unquoted field, text is quoted (so surrounding spaces, tabs and line
breaks survive), dates are yyyy-MM-dd and timestamps ISO-8601 in UTC. The load
parses with the declared schema, so every executor parses its files independently
and no extra pass runs. For sources without one, one pass over all values finds
the narrowest type of every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import use_utc
from dimforge.sources.raw import SCHEMAS
from dimforge.sources.store import publish_table

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # columns in another order than declared are an error
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

SOURCES = ["raw_customers", "raw_tier_history", "raw_orders", "raw_web_events"]


def has_broken_lines(spark: SparkSession, folder: str) -> bool:
    """Whether a value of the files spans lines: some line then has an odd number of
    quotes. The search reads the files in splits and stops at the first such line."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(folder).where(quotes % 2 == 1).isEmpty()


def read_csv_source(spark: SparkSession, folder: str, name: str, infer_schema: bool = False,
                    multi_line: bool | None = None) -> DataFrame:
    """Parse one source folder with its declared schema, or with column types
    taken from one more pass over the files (`infer_schema`).

    With line breaks inside values (`multi_line`, looked up if not given) each file
    is read by one task, so such exports should come as many files of moderate size;
    all others are read in splits.
    """
    if multi_line is None:
        multi_line = has_broken_lines(spark, folder)
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if infer_schema:
        rows = reader.csv(folder)
        return with_types(rows, column_types(rows))
    return reader.schema(SCHEMAS[name]).csv(folder)


#: What the values of each type look like. A column has the first type that all of
#: its values have.
TYPES = {
    "long": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$",
}


def column_types(rows: DataFrame) -> list[tuple[str, str, int]]:
    """The type of every text column, and how many values it has.

    All values count, in one aggregation that combines within tasks, so the order
    of rows and their split into files don't matter. Empty fields are no values; a
    column without any is a string.
    """
    found = []
    for i, name in enumerate(rows.columns):
        value = F.col(f"`{name}`")
        filled = value != ""
        found.append(F.count_if(filled).alias(f"n{i}"))
        for kind, pattern in TYPES.items():
            parsed = value.try_cast(kind)
            fits = value.rlike(pattern) & parsed.isNotNull()
            if kind == "double":
                fits &= F.abs(parsed) < float("inf")
            found.append(F.coalesce(F.bool_and(F.when(filled, fits)), F.lit(False)).alias(f"{kind}{i}"))
    facts = rows.agg(*found).first()
    return [(name, next((kind for kind in TYPES if facts[f"{kind}{i}"]), "string"), facts[f"n{i}"])
            for i, name in enumerate(rows.columns)]


def with_types(rows: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The text columns as values of these types; empty fields become NULL."""
    return rows.select(*[F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`")).try_cast(kind).alias(name)
                         for name, kind, _ in types])


def write_csv_source(df: DataFrame, folder: str) -> None:
    """Write a table as CSV in the layout `read_csv_source` expects."""
    (df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")})
     .option("quoteAll", "true").option("emptyValue", '""').mode("errorifexists").csv(folder))


def load_raw_sources(spark: SparkSession, csv_root: str, table_root: str,
                     sources: list[str] | None = None, infer_schema: bool = False) -> DataFrame:
    """Load `<csv_root>/<source>/` into raw tables and report row counts.

    Each load writes a new build of the table and re-points the table name,
    so a rerun replaces the previous load instead of appending to it.
    """
    use_utc(spark)
    counts = []
    for name in sources or SOURCES:
        rows = read_csv_source(spark, f"{csv_root}/{name}", name, infer_schema)
        table = publish_table(rows, name, table_root)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "table_name string, row_count long").select(
        "table_name", F.col("row_count").cast("long"))


def load_raw_sources_inferred(spark: SparkSession, csv_root: str, table_root: str,
                              sources: list[str] | None = None) -> DataFrame:
    """Load `<csv_root>/<source>/` into raw tables with the types that their values
    have, replacing earlier loads, and report the type and number of values of every
    column in file order."""
    use_utc(spark)
    report = []
    for name in sources or SOURCES:
        folder = f"{csv_root}/{name}"
        rows = spark.read.options(**CSV_OPTIONS).option("multiLine", has_broken_lines(spark, folder)).csv(folder)
        types = column_types(rows)
        publish_table(with_types(rows, types), name, table_root)
        report += [(name, column, i, kind, n) for i, (column, kind, n) in enumerate(types, 1)]
    return spark.createDataFrame(
        report, "table_name string, column_name string, position long, data_type string, filled_values long")
