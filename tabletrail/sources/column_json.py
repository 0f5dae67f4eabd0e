"""Column-major JSON checkpoints ``{column: {row_id: value}}``.

Rows are cut into chunks of at most ``chunk_rows`` by row id; each chunk becomes one JSON
document (one line of a text file), so no document is larger than a chunk. Reading back
takes every column's entries apart once and groups them by row id, in time proportional to the
number of values. These are typed by the declared schema, so ids stay text and 64-bit integers
stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_ROWS = 100_000


def write_column_json(df: DataFrame, path: str, row_id: str = "row_id", chunk_rows: int = CHUNK_ROWS) -> None:
    """Write ``df`` as column-major JSON documents keyed by ``row_id``."""
    cols = [c for c in df.columns if c != row_id]
    chunk = F.floor(F.col(row_id) / F.lit(chunk_rows))
    entries = [F.map_from_entries(F.collect_list(F.struct(F.col(row_id).cast("string"), F.col(c)))).alias(c)
               for c in cols]
    docs = df.groupBy(chunk.alias("__chunk")).agg(*entries)
    docs.select(F.to_json(F.struct(*cols)).alias("value")).write.mode("errorifexists").text(path)


def read_column_json(spark: SparkSession, path: str, schema: T.StructType, row_id: str = "row_id") -> DataFrame:
    """Read documents written by ``write_column_json`` back into typed rows."""
    cols = [f for f in schema.fields if f.name != row_id]
    doc_type = T.StructType([T.StructField(f.name, T.MapType(T.StringType(), T.StringType())) for f in cols])
    docs = spark.read.text(path).select(F.from_json("value", doc_type).alias("d"))
    values = None
    for i, f in enumerate(cols):
        column = docs.select(F.explode(f"d.{f.name}").alias("id", "text")).select("id", F.lit(i).alias("i"), "text")
        values = column if values is None else values.unionByName(column)
    rows = values.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("i", "text"))).alias("row"))
    return rows.select(F.col("id").cast("bigint").alias(row_id),
                       *[F.col("row")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(cols)])
