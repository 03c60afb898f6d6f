"""Publishing tables without deleting anything.

A build writes each table to a new folder named after the run
(`<root>/<table>/<run id>`), then points the session catalog's table of
that name at the new folder. Readers of the table name always see one
complete build; a rerun writes another folder and re-points the name, so
tables are replaced, never appended to, and no earlier files are removed
(old builds can be expired by the storage's own retention).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import checkpoint_root, run_id


def table_folder(root: str, name: str, run: str) -> str:
    return f"{root.rstrip('/')}/{name}/{run}"


def publish_table(df: DataFrame, name: str, root: str, run: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a new build of table `name` and re-point the name to it.

    Returns the written folder read back (not the catalog name, which a
    concurrent build may re-point), which also cuts the lineage of later
    steps at this table.
    """
    spark = df.sparkSession
    path = table_folder(root, name, run or run_id())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    point_table(spark, name, path)
    return spark.read.parquet(path)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table `name` an external Parquet table at `path`.

    A table with the same columns moves to the new folder at once, so readers
    always find it. Otherwise it is dropped and made anew; dropping an external
    table only forgets its metadata, and its files stay.
    """
    if spark.catalog.tableExists(name):
        new = [(f.name, f.dataType) for f in spark.read.parquet(path).schema.fields]
        old = spark.table(name).schema.fields
        partitioned = any(c.isPartition for c in spark.catalog.listColumns(name))
        if not partitioned and [(f.name, f.dataType) for f in old] == new:
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy model under a name (staging is never materialized)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def job_root(spark: SparkSession, job: str) -> str:
    """The job's folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/dimforge/{job}"
