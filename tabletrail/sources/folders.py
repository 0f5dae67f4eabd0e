"""Reading whole folders and storage prefixes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletrail.sources.dumps import align_by_header, read_csv_lines
from tabletrail.sources.exports import parse_documents, read_documents, relative_path
from tabletrail.sources.files import join_path, list_files


def read_folder(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every ``.csv`` and ``.json`` file directly in ``root/folder`` (not its subfolders),
    stacked by column name: one map of name -> text per data row, with path and format."""
    csv_rows = align_by_header(read_csv_lines(spark, root, folder, recursive=False))
    csv = csv_rows.select("path", F.lit("csv").alias("format"), "row")
    docs = read_documents(spark, root, folder, recursive=False)
    json_rows = parse_documents(docs).select("path", F.lit("json").alias("format"), F.col("cells").alias("row"))
    return csv.unionByName(json_rows)


def folder_file_counts(rows: DataFrame) -> DataFrame:
    """Per file read: path, format and data rows."""
    return rows.groupBy("path", "format").agg(F.count(F.lit(1)).alias("data_rows"))


def read_folder_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Per ``.csv`` or ``.json`` file directly in the folder: its data rows (files without
    data rows included with 0)."""
    base = f"{root.rstrip('/')}/{folder.strip('/')}"
    listed = None
    for suffix, fmt in ((".csv", "csv"), (".json", "json")):
        try:
            files = (spark.read.format("binaryFile").load(f"{base}/*{suffix}")
                     .select(relative_path(F.col("path"), root).alias("path"), F.lit(fmt).alias("format")))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        listed = files if listed is None else listed.unionByName(files)
    if listed is None:
        return spark.createDataFrame([], "path string, format string, data_rows bigint")
    counts = folder_file_counts(read_folder(spark, root, folder))
    out = listed.join(counts.drop("format"), "path", "left")
    return out.select("path", "format", F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))


def scan_prefix(spark: SparkSession, root: str, folder: str, name_prefix: str | None = None) -> DataFrame:
    """Files at any depth under ``root/folder`` whose name starts with ``name_prefix``:
    path, size in bytes and landing (modification) time.

    Only file metadata is listed, as a file index does; the listing keeps the file system's
    full time precision, which Hadoop's file status rounds to milliseconds.
    """
    base = join_path(root, folder)
    prefix = folder.strip("/") + "/"
    rows = [(prefix + rel, size, datetime.fromtimestamp(mtime, tz=timezone.utc).replace(tzinfo=None))
            for rel, size, mtime in list_files(base)
            if name_prefix is None or rel.rsplit("/", 1)[-1].startswith(name_prefix)]
    return spark.createDataFrame(rows, "path string, bytes bigint, landed_at timestamp_ntz") \
        .withColumn("landed_at", F.col("landed_at").cast("timestamp"))
