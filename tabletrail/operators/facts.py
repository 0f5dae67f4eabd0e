"""Orders, dining sessions and their attachment to events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.clicks import ClickRule, click_path, matching_rule, qualified_path, rule_label
from tabletrail.operators.joins import left_join_spread_nulls
from tabletrail.schemas import FACT_COLUMNS, ORDER_COLUMNS


def order_session_outcomes(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every order row with its dining-session outcome and party size.

    A left join on order id: an order row pairs with every session row of its order (the
    fan-out of overlapping dumps is kept); an order without a session keeps one row.
    """
    o = orders.select(*[F.col(c) for c in ORDER_COLUMNS if c != "ordered_at"])
    s = sessions.select(F.col("order_id").alias("__sid"), "session_status", "party_size")
    return (o.join(s, o["order_id"] == s["__sid"], "left")
            .select("order_id", "customer_id", "order_status", "login_status", "member_type", "store_id",
                    "session_status", "party_size"))


def label_click_expr(text, rules: Sequence[ClickRule]):
    """(rule number, label) columns for rule text; the label falls back to the text."""
    rule_no = matching_rule(text, rules)
    return rule_no, rule_label(rule_no, rules, text)


def attach_orders_and_labels(audience: DataFrame, outcomes: DataFrame, rules: Sequence[ClickRule],
                             carry: Sequence[str] = ()) -> DataFrame:
    """Order and session columns, labelled click paths and per-order engagement totals.

    ``audience`` rows carry ``filled_order_id``; ``outcomes`` is ``order_session_outcomes``.
    Null order ids never match, and are spread across tasks rather than hashed together.
    ``carry`` names audience columns kept after the fact columns (such as the export).

    An order's total counts each of its events once for every outcome row, as the facts do. It is worked out
    before the join, so that the events are shuffled once.
    """
    engaged = (audience.filter(F.col("filled_order_id").isNotNull()).groupBy(F.col("filled_order_id").alias("order_id"))
               .agg(F.sum("engagement_time_msec").alias("__engaged")))
    totals = (outcomes.groupBy("order_id").agg(F.count(F.lit(1)).alias("__rows")).join(engaged, "order_id")
              .select(F.col("order_id").alias("__tid"),
                      F.coalesce(F.col("__engaged") * F.col("__rows"), F.lit(0)).cast("bigint").alias("engagement_msec_total")))
    o = outcomes.join(totals, F.col("order_id") == F.col("__tid"), "left").drop("__tid").withColumnRenamed("order_id", "__oid")
    joined = left_join_spread_nulls(audience, o, "filled_order_id", "__oid", ["event_seq"])
    path = qualified_path(F.col("event_name"), F.col("uri"), click_path())
    staged = joined.select(
        "event_seq", "event_time", "event_name", "user_pseudo_id", "page_location", "page_referrer",
        "engagement_time_msec", F.col("__oid").alias("order_id"), "customer_id", "order_status",
        "login_status", "session_status", "party_size", path.alias("css_path"), "ga_session_number",
        "uri", "member_type", "store_id", "engagement_msec_total", *carry)
    _, label = label_click_expr(F.col("css_path"), rules)
    labelled = staged.withColumn("css_label", F.when(F.col("event_name") == "Click", label))
    return labelled.select(*FACT_COLUMNS, *carry)


def order_engagement_totals(facts: DataFrame) -> DataFrame:
    """Per non-null order: its fact rows and their summed engagement (0 when all null)."""
    return (facts.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.coalesce(F.sum("engagement_time_msec"), F.lit(0)).cast("bigint").alias("engagement_msec_total")))
