"""Distinct visitors over any days and stores, from one small summary per day and store.

A summary is a theta sketch: a bounded sample of hashed visitor ids. Sketches can be united and
intersected, so the visitors of a week, of several stores, or those who came back are read from the
summaries alone. Up to ``2 ** SKETCH_BITS`` visitors the counts are exact, beyond that within about 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.operators.visits import LOCAL_ZONE

SKETCH_BITS = 14
MONTH, WEEK = 28, 7


def visitor_summaries(prepared: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """(day, store_id, visitors): a sketch of each local day's visitors of a store. Repeated facts change nothing."""
    day = F.to_date(F.from_utc_timestamp("event_time", zone)).alias("day")
    seen = prepared.filter("user_pseudo_id is not null and event_time is not null")
    return seen.groupBy(day, "store_id").agg(F.theta_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("visitors"))


def store_active_visitors(summaries: DataFrame) -> DataFrame:
    """Per day and store, and for all stores together (null): visitors of the last day, 7 and 28 days, and those
    of the 7 days who were there in the 7 days before. A day without visitors counts if one came within 28 days."""
    last = summaries.agg(F.max("day")).first()[0]
    all_stores = summaries.groupBy("day").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    known = summaries.filter("store_id is not null").unionByName(all_stores.withColumn("store_id", F.lit(None).cast("string")))
    # Each summary counts for the days on which it is 0 to 27 days old.
    aged = known.select("store_id", "visitors", F.posexplode(F.sequence("day", F.date_add("day", MONTH - 1))).alias("age", "day")).filter(F.col("day") <= F.lit(last))

    def visitors(first: int, end: int) -> Column:
        return F.theta_union_agg(F.when(F.col("age").between(first, end - 1), F.col("visitors")), SKETCH_BITS)
    ranges = aged.groupBy("day", "store_id").agg(visitors(0, 1).alias("d1"), visitors(0, WEEK).alias("d7"), visitors(0, MONTH).alias("d28"),
                                                 visitors(WEEK, 2 * WEEK).alias("before"))
    def count(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return ranges.select("day", "store_id", count("d1").alias("visitors_1d"), count("d7").alias("visitors_7d"), count("d28").alias("visitors_28d"),
                         count(F.theta_intersection("d7", "before")).alias("returning_7d"))
