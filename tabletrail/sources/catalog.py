"""Catalog tables: namespaces, whole-table reads and per-export fact loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.session import shared_dir
from tabletrail.sources.files import exists


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def read_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.read.table(f"`{namespace}`.`{table}`")


def append_table(df: DataFrame, namespace: str, table: str) -> None:
    """Append rows, creating the namespace and the table from the data's schema if needed."""
    spark = df.sparkSession
    create_namespace(spark, namespace)
    df.write.mode("append").saveAsTable(f"`{namespace}`.`{table}`")


def ensure_partitioned_table(spark: SparkSession, df: DataFrame, namespace: str, table: str,
                             partition: str, location: str | None = None) -> str:
    """Create ``namespace.table`` partitioned by ``partition`` from ``df``'s schema if absent."""
    create_namespace(spark, namespace)
    name = f"`{namespace}`.`{table}`"
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        location = location or f"{shared_dir(spark)}/warehouse/{namespace}.db/{table}"
        cols = [c for c in df.columns if c != partition] + [partition]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in sorted(df.schema.fields, key=lambda f: cols.index(f.name)))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
                  f"PARTITIONED BY (`{partition}`) LOCATION '{location}'")
        if exists(location):
            spark.catalog.recoverPartitions(f"{namespace}.{table}")
    return name


def replace_partitions(df: DataFrame, namespace: str, table: str, partition: str = "export_id",
                       loaded: DataFrame | None = None) -> None:
    """Load rows so that each partition value present in ``df`` is replaced as a whole.

    Dynamic partition overwrite rewrites only the partitions the rows belong to, at job
    commit; a failed load raises and leaves every partition as it was. ``loaded`` holds all
    partition values of the load; those without rows in ``df`` are emptied.

    Each task sorts its rows by partition before it writes them, so they are dealt out by size first.
    """
    spark = df.sparkSession
    name = ensure_partitioned_table(spark, df, namespace, table, partition)
    columns = spark.table(name).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*columns).hint("rebalance", partition).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    if loaded is None:
        return
    stored = spark.table(name)
    emptied = (loaded.select(partition).distinct().join(df.select(partition).distinct(), partition, "left_anti")
               .join(stored.select(partition).distinct(), partition, "left_semi"))
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored.schema if f.name != partition)
    for row in emptied.collect():
        value = str(row[partition]).replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition}` = '{value}') SELECT {nothing} WHERE false")


def read_partitions(spark: SparkSession, namespace: str, table: str, partition: str, values: DataFrame) -> DataFrame:
    """The table's rows whose partition value is in ``values``."""
    return read_table(spark, namespace, table).join(values.select(partition).distinct(), partition, "left_semi")


def partition_counts(spark: SparkSession, namespace: str, table: str, partition: str = "export_id",
                     values: DataFrame | None = None) -> DataFrame:
    """Rows per partition value (optionally only the given values)."""
    rows = spark.table(f"`{namespace}`.`{table}`")
    if values is not None:
        rows = rows.join(values.select(partition).distinct(), partition, "left_semi")
    return rows.groupBy(partition).agg(F.count(F.lit(1)).alias("fact_rows"))
