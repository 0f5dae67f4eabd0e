"""Engagement per UI label and per outcome cohort.

Labels are open-ended (unmatched click paths pass through as labels), so rankings keep
only the top k per cohort: ``row_number() <= k`` lets Spark insert a per-task group limit
before the shuffle, and totals attached to every row come from scalar subqueries rather
than a single-partition window or a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.labels import is_transition, millis_to_seconds, short_label

SCROLL_LABEL = "diner-menus-horizontal_scroll_items"
TOP_K = 20


def engagement_by_label(prepared: DataFrame) -> DataFrame:
    """Mean engagement per (cohort, label): cohort ``all`` and each exact outcome value."""
    cohorts = F.explode(F.array(F.lit("all"), F.col("session_status")))
    rows = (prepared.filter(F.col("css_label").isNotNull())
            .select(cohorts.alias("cohort"), "css_label", "engagement_time_msec")
            .filter(F.col("cohort").isNotNull()))
    return (rows.groupBy("cohort", "css_label")
            .agg(F.count(F.lit(1)).alias("facts"), F.avg("engagement_time_msec").alias("mean"))
            .withColumn("mean_seconds", millis_to_seconds("mean")))


def top_engagement_labels(prepared: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k labels with the highest mean engagement, for all facts and failed sessions."""
    cohorts = F.explode(F.array(F.lit("all"), F.when(F.col("session_status") == "Failed", F.lit("failed"))))
    per_label = (prepared.filter(F.col("css_label").isNotNull())
                 .select(cohorts.alias("cohort"), "css_label", "engagement_time_msec")
                 .filter(F.col("cohort").isNotNull())
                 .groupBy("cohort", "css_label")
                 .agg(F.avg("engagement_time_msec").alias("mean")))
    counts = per_label.groupBy(F.col("cohort").alias("__c")).agg(F.count(F.lit(1)).alias("label_count"))
    order = Window.partitionBy("cohort").orderBy(F.desc("mean"), F.asc("css_label"))
    ranked = (per_label.filter(F.col("mean").isNotNull())
              .withColumn("rank", F.row_number().over(order).cast("int"))
              .filter(F.col("rank") <= k))
    return (ranked.join(F.broadcast(counts), ranked["cohort"] == counts["__c"])
            .select("cohort", "rank", "css_label", "mean", millis_to_seconds("mean").alias("mean_seconds"),
                    "label_count"))


def label_rank(top: DataFrame, label: str = SCROLL_LABEL) -> DataFrame:
    """Where one label sits in each cohort's top list; no row when outside it."""
    return top.filter(F.col("css_label") == label).select("cohort", "rank", "mean", "mean_seconds", "label_count")


def transition_engagement_gaps(prepared: DataFrame) -> DataFrame:
    """Mean engagement per transition button: all, failed and successful, with the gap."""
    eng = F.col("engagement_time_msec")
    status = F.col("session_status")
    means = (prepared.filter(is_transition("css_label"))
             .groupBy("css_label")
             .agg(F.avg(eng).alias("mean_all"),
                  F.avg(F.when(status == "Failed", eng)).alias("mean_failed"),
                  F.avg(F.when(status == "Success", eng)).alias("mean_success")))
    gap = F.abs(F.col("mean_failed") - F.col("mean_success"))
    return means.select("css_label", short_label("css_label").alias("short_label"), "mean_all", "mean_failed",
                        "mean_success", (F.col("mean_failed") > F.col("mean_success")).alias("failed_slower"),
                        gap.alias("gap"), millis_to_seconds(gap).alias("gap_seconds"))


def largest_transition_gap(gaps: DataFrame) -> DataFrame:
    """The transition label with the largest non-null gap (ties to the smallest label)."""
    return (gaps.filter(F.col("gap").isNotNull())
            .orderBy(F.desc("gap"), F.asc("css_label")).limit(1)
            .select("css_label", "gap", millis_to_seconds("gap").alias("gap_seconds")))


def transition_click_counts(prepared: DataFrame) -> DataFrame:
    """Clicks and distinct visitors per transition button and outcome (null outcome kept)."""
    return (prepared.filter((F.col("event_name") == "Click") & is_transition("css_label"))
            .groupBy("css_label", "session_status")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_pseudo_id").alias("visitors")))


def visitors_by_outcome(prepared: DataFrame) -> DataFrame:
    """Distinct visitors per exact outcome, ranked largest first (ties by outcome)."""
    per = (prepared.filter(F.col("session_status").isNotNull())
           .groupBy("session_status").agg(F.count_distinct("user_pseudo_id").alias("visitors")))
    # One row per outcome value: a handful of rows, so a global ordering is cheap.
    order = Window.orderBy(F.desc("visitors"), F.asc("session_status"))
    return per.withColumn("rank", F.row_number().over(order).cast("int"))


def recurring_customers(prepared: DataFrame) -> DataFrame:
    """Customers seen under more than one browser id, with how many such customers exist."""
    per = (prepared.filter(F.col("customer_id").isNotNull() & F.col("user_pseudo_id").isNotNull())
           .groupBy("customer_id").agg(F.count_distinct("user_pseudo_id").alias("visitors"))
           .filter(F.col("visitors") > 1))
    total = per.select(F.count(F.lit(1))).scalar()
    return per.select("customer_id", "visitors", total.alias("recurring_total"))


def distinct_values(prepared: DataFrame, column: str = "css_label") -> DataFrame:
    """Each distinct value of a column (null included) with its row count, and the number
    of distinct non-null values on every row."""
    per = prepared.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("facts"))
    total = per.select(F.count("value")).scalar()
    return per.select("value", "facts", total.alias("distinct_non_null"))
