"""Reading the site's Parquet tables from a folder.

Raw events have no key, and re-delivered exports repeat whole rows, so each event gets
``event_seq``: a stable number built from the file it was read from and its row position
in that file (``_metadata.row_index``). It does not depend on how the files are split into
tasks, so a recomputed partition after an executor loss numbers its rows identically.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Row positions take the low 40 bits; the file's number within the table the bits above.
ROW_BITS = 40
# A shuffle gets a partition for this much of a table's files. Rows take some 20 times as much when shuffled.
SHUFFLE_FILE_BYTES = 4_000_000
# Up to this many files, the file numbering is broadcast to the scan instead of shuffled.
BROADCAST_FILE_LIMIT = 100_000


def _code_digest() -> str:
    """Digest of the library's own source, so saved results never outlive the code."""
    root = Path(__file__).resolve().parents[1]
    h = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short digest of the tables' files (path, size, modification time) and the library code.

    Spark lists the files, so they can be wherever it reads; their content isn't read.
    """
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in names])
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{_code_digest()}:{state[0]}:{state[1]}".encode()).hexdigest()[:16]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def size_shuffles(spark: SparkSession, path: str) -> None:
    """Raise the session's number of shuffle partitions to what the files under ``path`` need.

    With a fixed number, each task would read, sort and spill more as the table grows. Adaptive execution
    merges partitions that turn out small. The number is never lowered.
    """
    files = spark.read.format("binaryFile").load(path)
    needed = (files.agg(F.sum("length")).first()[0] or 0) // SHUFFLE_FILE_BYTES
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    size_shuffles(spark, path)
    return spark.read.parquet(path)


def with_row_seq(df: DataFrame, name: str = "event_seq") -> DataFrame:
    """Add a stable, distinct row number to a DataFrame read straight from Parquet files."""
    n_files = len(df.inputFiles())
    base = df.select("*", F.col("_metadata.row_index").alias("__row"),
                     F.col("_metadata.file_path").alias("__file"))
    if n_files <= 1:
        return base.withColumn(name, F.col("__row")).drop("__row", "__file")
    files = base.select("__file").distinct()
    numbered = files.withColumn("__file_no", F.row_number().over(Window.orderBy("__file")) - 1)
    if n_files <= BROADCAST_FILE_LIMIT:
        numbered = F.broadcast(numbered)
    return (base.join(numbered, "__file")
            .withColumn(name, F.shiftleft(F.col("__file_no").cast("bigint"), ROW_BITS) + F.col("__row"))
            .drop("__row", "__file", "__file_no"))


def spread_input(df: DataFrame) -> DataFrame:
    """Deal out rows that arrive in fewer splits than the cluster has cores.

    A large table arrives in many files and splits and is left alone. A table stored as a
    few large row groups would otherwise decode every nested parameter list in a handful
    of tasks. The number of parts follows the size of the rows, so none grows with the table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.hint("rebalance")
    return df


def read_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw analytics events with ``event_seq``."""
    return with_row_seq(read_table(spark, data_dir, "web_events"))


def read_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_records")


def read_dining_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dining_sessions")


def read_click_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_rules")


def read_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")
