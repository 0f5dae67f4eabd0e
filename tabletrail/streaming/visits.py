"""The order that every visit is working on, kept up to date while events arrive.

Events come late, out of order and more than once. What is kept of a visit (the newest order and its
time, the last event, the different orders) can be merged in any order and any number of times with the
same result, so it lives in a keyed table instead of a stream's state: no event is too late, and
visits that ended long ago take no memory. Whether a visit has ended depends on the newest event of all, so
it is told when the table is read, also for visits without new events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrail.functions.params import event_time, param_int, param_text
from tabletrail.operators.audience import filter_diner_hosts
from tabletrail.streaming.keyed import KeyedTable

VISIT = ("user_pseudo_id", "ga_session_id")
#: A visit without events for longer than this has ended.
IDLE_MINUTES = 30
_STATE = ("user_pseudo_id string, ga_session_id bigint, newest struct<seen_at: timestamp, order_id: bigint>, "
          "last_event_at timestamp, order_ids array<bigint>")


def visit_orders(events: DataFrame) -> DataFrame:
    """What a batch of raw events says about the visits on the diner hosts."""
    named = events.select("user_pseudo_id", event_time("event_timestamp").alias("seen_at"), param_text("page_location").alias("page_location"),
                          param_int("ga_session_id").alias("ga_session_id"), param_int("myCurrentOrderId").alias("order_id"))
    visits = filter_diner_hosts(named).filter("user_pseudo_id is not null and ga_session_id is not null")
    return visits.groupBy(*VISIT).agg(
        F.max(F.when(F.col("order_id").isNotNull(), F.struct("seen_at", "order_id"))).alias("newest"),
        F.max("seen_at").alias("last_event_at"), F.collect_set("order_id").alias("order_ids"))


def merged_visits(rows: DataFrame) -> DataFrame:
    """One row per visit from any number of them."""
    return rows.groupBy(*VISIT).agg(F.max("newest").alias("newest"), F.max("last_event_at").alias("last_event_at"),
                                    F.array_distinct(F.flatten(F.collect_list("order_ids"))).alias("order_ids"))


def current_orders(visits: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Per visit: its order, since when that is known, its last event, its orders and whether it has ended."""
    newest = visits.agg(F.max("last_event_at")).first()[0]
    ended = F.col("last_event_at") < F.lit(newest) - F.expr(f"interval {idle_minutes} minutes")
    return visits.select(*VISIT, F.col("newest.order_id").alias("order_id"), F.col("newest.seen_at").alias("order_seen_at"), "last_event_at",
                         F.size("order_ids").cast("bigint").alias("orders"), ended.alias("ended"))


def stream_current_orders(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, output: str) -> DataFrame:
    """Merge all raw events that have arrived in ``source`` into the table at ``output``, and return every
    visit's current order. A restart goes on where ``checkpoint`` says."""
    table = KeyedTable(spark, output, VISIT)

    def merge(batch: DataFrame, number: int) -> None:
        table.merge(visit_orders(batch), f"batch {number}", merged_visits)
    query = (spark.readStream.schema(schema).parquet(source).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_orders(table.read(_STATE))
