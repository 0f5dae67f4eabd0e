"""Ordering funnel: visitors reaching each step, outcomes of journeys ending at payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.pages import funnel_step
from tabletrail.operators.stats import exact_quantiles
from tabletrail.session import save_and_reload

# Outcome rows that always appear in the funnel report, even at zero.
FIXED_OUTCOMES = ("success", "failed")

# The funnel chart's steps, in order: (kind, step, position of the step it converts from).
# Both outcomes convert from the payment page.
CHOSEN_STEPS = (
    ("step", "session_start", None),
    ("step", "menus", 1),
    ("step", "tab", 2),
    ("step", "payment/approval", 3),
    ("outcome", "success", 4),
    ("outcome", "failed", 4),
)


#: The steps of the ordered funnel, and how long it may take.
ORDERED_STEPS = ("session_start", "menus", "tab", "payment/approval")
ORDERED_SECONDS = 2 * 3600


def last_fact_per_visitor(prepared: DataFrame) -> DataFrame:
    """Each visitor's final fact: time, step, outcome. Of facts at one time, the greatest step counts, then
    the greatest outcome.

    ``max`` over a struct is a partial aggregate, so a visitor with a huge history is
    reduced map-side instead of sorted in one task.
    """
    last = F.max(F.struct("event_time", funnel_step().alias("step"), "session_status"))
    return (prepared.filter(F.col("user_pseudo_id").isNotNull())
            .groupBy("user_pseudo_id").agg(last.alias("l"))
            .select("user_pseudo_id", F.col("l.event_time").alias("event_time"), F.col("l.step").alias("step"),
                    F.col("l.session_status").alias("session_status"),
                    F.coalesce(F.col("l.step").startswith("payment"), F.lit(False)).alias("ends_at_payment")))


def funnel_reach(prepared: DataFrame) -> DataFrame:
    """Distinct visitors per step; every page name seen (even only on QR scans) appears."""
    pairs = prepared.select(F.explode(F.array(
        F.struct(funnel_step().alias("step"), F.col("user_pseudo_id").alias("v")),
        F.struct(F.col("uri").alias("step"), F.lit(None).cast("string").alias("v")))).alias("p"))
    return pairs.groupBy(F.col("p.step").alias("step")).agg(F.count_distinct("p.v").alias("visitors"))


def funnel_outcomes(prepared: DataFrame, fixed: Sequence[str] = FIXED_OUTCOMES) -> DataFrame:
    """Visitors whose last fact is a payment page, by lower-cased outcome (null skipped)."""
    last = last_fact_per_visitor(prepared)
    ended = (last.filter(F.col("ends_at_payment") & F.col("session_status").isNotNull())
             .select(F.lower("session_status").alias("step"), F.lit(1).alias("w")))
    spark = prepared.sparkSession
    domain = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in fixed])).alias("step"),
                                   F.lit(0).alias("w"))
    return ended.unionByName(domain).groupBy("step").agg(F.sum("w").cast("bigint").alias("visitors"))


def funnel_report(prepared: DataFrame) -> DataFrame:
    """Rows of kind ``step`` (reach per step) and ``outcome`` (journeys ending at payment)."""
    steps = funnel_reach(prepared).select(F.lit("step").alias("kind"), "step", "visitors")
    outcomes = funnel_outcomes(prepared).select(F.lit("outcome").alias("kind"), "step", "visitors")
    return steps.unionByName(outcomes)


def funnel_attrition(report: DataFrame, chosen: Sequence[tuple] = CHOSEN_STEPS) -> DataFrame:
    """Conversion and drop-off between the chosen steps (a handful of rows)."""
    spark = report.sparkSession
    plan = spark.createDataFrame(
        [(i + 1, kind, step, prev) for i, (kind, step, prev) in enumerate(chosen)],
        "position int, kind string, step string, prev int")
    counted = (plan.join(report, ["kind", "step"], "left")
               .select("position", "step", "prev", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors")))
    prev = counted.select(F.col("position").alias("prev"), F.col("visitors").alias("prev_visitors"))
    conv = F.when(F.col("prev_visitors") > 0, F.col("visitors") / F.col("prev_visitors"))
    rank = F.row_number().over(Window.orderBy(F.desc("visitors"), "position")).cast("int")
    return (counted.join(prev, "prev", "left")
            .select("position", "step", "visitors", rank.alias("rank_by_count"),
                    conv.alias("conversion"), (F.lit(1.0) - conv).alias("drop_off")))


def approx_funnel_reach(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per step (HyperLogLog++), never above the step's facts.

    Sketches merge map-side, so the shuffle carries one small sketch per step and task.
    """
    pairs = prepared.select(F.explode(F.array(
        F.struct(funnel_step().alias("step"), F.col("user_pseudo_id").alias("v")),
        F.struct(F.col("uri").alias("step"), F.lit(None).cast("string").alias("v")))).alias("p"))
    per = pairs.groupBy(F.col("p.step").alias("step")).agg(
        F.approx_count_distinct("p.v", rsd).alias("est"), F.count("p.v").alias("n"))
    return per.select("step", F.least("est", "n").cast("bigint").alias("visitors_approx"))


def ordered_funnel(prepared: DataFrame, steps: Sequence[str] = ORDERED_STEPS, limit_seconds: int = ORDERED_SECONDS) -> DataFrame:
    """Visitors who take ``steps`` in order within the time limit, overall (null store) and per store.

    A visitor completes a position with one fact of each step up to it, none earlier than the one before
    and the last at most ``limit_seconds`` after the first. Other facts may lie between. Per position: visitors,
    conversion from the position before, and the median of the visitors' shortest times.

    For the shortest way to a fact it is enough to know the latest start from which the step before it was
    reached. No way is longer than the limit, so each visitor's time is cut into buckets of that length and
    a bucket also sees the one before it. A visitor with very many facts is then many small groups.
    """
    limit = limit_seconds * 1_000_000
    position = F.when(F.lit(False), 0)
    for i, step in enumerate(steps, 1):
        position = position.when(funnel_step() == step, i)
    time = F.unix_micros("event_time")
    hits = (prepared.filter("user_pseudo_id is not null")
            .select(F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), "store_id"))).alias("store_id"),
                    "user_pseudo_id", position.alias("position"), time.alias("time"))
            .filter("position is not null").distinct())
    bucket = F.floor(F.col("time") / limit)
    seen = hits.withColumn("bucket", F.explode(F.array(bucket, bucket + 1))).withColumn("own", F.col("bucket") == bucket)
    so_far = Window.partitionBy("store_id", "user_pseudo_id", "bucket").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = seen.withColumn("start", F.when(F.col("position") == 1, F.col("time")))
    for i in range(2, len(steps) + 1):
        latest = F.max(F.when(F.col("position") == i - 1, F.col("start"))).over(so_far)
        seen = seen.withColumn("latest", latest).withColumn("start", F.when(F.col("position") == i, F.col("latest")).otherwise(F.col("start")))
    took = F.col("time") - F.col("start")
    shortest = (seen.filter(F.col("own") & (took <= limit)).groupBy("store_id", "user_pseudo_id", "position")
                .agg((F.min(took) / 1e6).alias("value"))
                .select(F.struct("store_id", "position").alias("column"), "value"))
    shortest = save_and_reload(shortest, "shortest-chains")  # counted and ranked
    counts = shortest.groupBy("column").agg(F.count(F.lit(1)).alias("visitors"))
    medians = exact_quantiles(shortest, (0.5,))

    spark = prepared.sparkSession
    stores = prepared.select("store_id").unionByName(spark.createDataFrame([(None,)], "store_id string")).distinct()
    places = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.lit(s).alias("step")) for i, s in enumerate(steps, 1)]))
    rows = stores.select("store_id", places.alias("p")).select(F.struct("store_id", "p.position").alias("column"), "p.step")
    rows = (rows.join(counts, "column", "left").join(medians, "column", "left")
            .select("column.*", "step", F.coalesce("visitors", F.lit(0)).alias("visitors"), F.col("q0").alias("median_seconds")))
    before = F.lag("visitors").over(Window.partitionBy("store_id").orderBy("position"))
    return rows.withColumn("before", before).select(
        "store_id", "position", "step", "visitors", F.when(F.col("before") > 0, F.col("visitors") / F.col("before")).alias("conversion"), "median_seconds")
