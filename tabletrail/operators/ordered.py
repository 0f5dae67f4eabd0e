"""Ordered scans within a group (a visitor, a visit) that stay parallel when one group is huge.

A window partitioned by visitor sends every event of a visitor to one task. One shared
in-store tablet can produce a large share of all events, so such a window would serialise
that share. These operators cut each group into time buckets: the window runs per
(group, bucket), and what crosses a bucket boundary (a running count, the last value
seen, the previous row) comes from a small per-bucket table built with partial
aggregation and a window over bucket summaries, then joined back on (group, bucket).
The result equals the plain per-group window.

Rows whose group key is null take no part in the scan; they are spread over negative
bucket numbers so they do not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.session import save_and_reload

# Default bucket width: one hour of event time, in microseconds.
HOUR_MICROS = 3_600_000_000
# Rows with a null group key are spread over this many negative buckets.
NULL_SPREAD = 1024
# Leaves enough bits for the hour of the greatest time in microseconds.
PLACE_BITS = 31

_B = "__bucket"


def _bucket(keys: Sequence[str], ts: str, width: int, spread_on: Sequence[str]) -> Column:
    valid = F.lit(True)
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    spread = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in spread_on]), F.lit(NULL_SPREAD))
    return F.when(valid & F.col(ts).isNotNull(), F.floor(F.col(ts) / F.lit(width))).otherwise(spread)


def _valid(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def fill_forward_then_back(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                           width: int = HOUR_MICROS) -> DataFrame:
    """Carry ``value`` forward in (ts, value nulls first) order within each group, then
    back-fill leading gaps with the group's first non-null value.

    A non-null value keeps itself; a null takes the latest non-null value at a strictly
    earlier ``ts``, else the first non-null of the group, else null. Rows with a null key
    get null.
    """
    keys = list(keys)
    rows = df.withColumn(_B, _bucket(keys, ts, width, [ts, value]))
    scanned = rows.filter(_valid(keys) & F.col(ts).isNotNull())
    # Every (group, bucket) present, and the first and last value of buckets holding any:
    # only rows with a value feed the (sort-based) struct aggregate.
    present = scanned.select(*keys, _B).distinct()
    mark = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    marks = (scanned.filter(F.col(value).isNotNull()).groupBy(*keys, _B)
             .agg(F.max(mark).alias("__last"), F.min(mark).alias("__first")))
    buckets = present.join(marks, [*keys, _B], "left")
    by_group = Window.partitionBy(*keys)
    before = by_group.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*keys, _B,
                             F.max("__last").over(before)["v"].alias("__carry"),
                             F.min("__first").over(by_group)["v"].alias("__group_first"))
    local = Window.partitionBy(*keys, _B).orderBy(F.col(ts).asc(), F.col(value).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(buckets, [*keys, _B], "left")
            .withColumn(out, F.when(_valid(keys), F.coalesce(F.last(value, ignorenulls=True).over(local),
                                                             F.col("__carry"), F.col("__group_first"))))
            .drop(_B, "__carry", "__group_first"))


def position_within(df: DataFrame, keys: Sequence[str], ts: str, seq: str, out: str,
                    width: int = HOUR_MICROS) -> DataFrame:
    """1-based position of each row within its group by (ts, seq); null for null keys."""
    keys = list(keys)
    rows = df.withColumn(_B, _bucket(keys, ts, width, [ts, seq]))
    counts = (rows.filter(_valid(keys) & F.col(ts).isNotNull())
              .groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__n")))
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _B, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy(*keys, _B).orderBy(F.col(ts).asc(), F.col(seq).asc())
    return (rows.join(offsets, [*keys, _B], "left")
            .withColumn(out, F.when(_valid(keys), F.col("__offset") + F.row_number().over(local)))
            .drop(_B, "__offset"))


def previous_row(df: DataFrame, keys: Sequence[str], ts: str, seq: str, carry: Sequence[str],
                 out: str, width: int = HOUR_MICROS, place: str | None = None) -> DataFrame:
    """Adds ``out``: a struct of the ``carry`` columns of the previous row in the group by
    (ts, seq), or null for the group's first row (and for null keys).

    ``place`` names a bigint column to add that puts the rows of a group in the same order: the row's
    time bucket, and in the low ``PLACE_BITS`` bits its position there."""
    keys = list(keys)
    rows = df.withColumn(_B, _bucket(keys, ts, width, [ts, seq]))
    payload = F.struct(*[F.col(c) for c in carry])
    lasts = (rows.filter(_valid(keys) & F.col(ts).isNotNull())
             .groupBy(*keys, _B)
             .agg(F.max(F.struct(F.col(ts).alias("t"), F.col(seq).alias("s"), payload.alias("p"))).alias("__last")))
    by_bucket = Window.partitionBy(*keys).orderBy(_B)
    prev = lasts.select(*keys, _B, F.lag("__last").over(by_bucket)["p"].alias("__prev_bucket"))
    local = Window.partitionBy(*keys, _B).orderBy(F.col(ts).asc(), F.col(seq).asc())
    added = {place: F.shiftleft(F.col(_B), PLACE_BITS) + F.row_number().over(local)} if place else {}
    return (rows.join(prev, [*keys, _B], "left")
            .withColumns({out: F.when(_valid(keys), F.coalesce(F.lag(payload).over(local), F.col("__prev_bucket"))), **added})
            .drop(_B, "__prev_bucket"))


def global_position(df: DataFrame, order: Sequence[Column], out: str, partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, computed in parallel.

    Rows are range-partitioned on the order (a hot leading value is split across ranges by
    the later columns), numbered within each sorted range, and shifted by the row counts of
    the earlier ranges. Only one row per range is combined globally, never the data.
    Rows tied on every order column get distinct, consecutive positions in arbitrary order.

    The sorted ranges are saved first: range bounds are sampled, so computing the ranges once to
    count them and again to number their rows could cut them differently.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = save_and_reload(ranged.withColumn("__pid", F.spark_partition_id())
                               .withColumn("__mid", F.monotonically_increasing_id()), "sorted-ranges")
    counts = numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, so the offsets are small and safe to broadcast.
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    return (numbered.join(F.broadcast(offsets), "__pid")
            .withColumn(out, F.col("__off") + local + F.lit(1))
            .drop("__pid", "__mid", "__off"))
