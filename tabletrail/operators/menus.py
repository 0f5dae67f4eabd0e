"""What diners look at and order: views and adds per menu item, and items ordered together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.clicks import ClickRule
from tabletrail.functions.params import param_int, param_text
from tabletrail.operators.clicks import labelled_clicks

#: Labels of the buttons that put an item on the tab.
ADD_LABELS = ("diner-menus-btn_quick_add", "diner-menus-btn_add_item")


def item_events(events: DataFrame, titles: DataFrame, rules: Sequence[ClickRule]) -> DataFrame:
    """Views and adds on the menu pages: kind, item_id, user_pseudo_id, ga_session_id.

    Re-delivered copies of an event count once. The item is the one whose title the page shows,
    null if no title matches exactly.
    """
    distinct = events.drop("export_id").distinct()
    shown = [param_text("page_title").alias("title"), "user_pseudo_id", param_int("ga_session_id").alias("ga_session_id")]
    views = distinct.filter(F.col("event_name") == "view_item").select(F.lit("view").alias("kind"), *shown)
    # By number, not by label: the filter moves below the labelling, whose text would be spelled out once per rule.
    adding = [rule.rule_no for rule in rules if rule.label in ADD_LABELS]
    adds = labelled_clicks(distinct, rules).filter(F.col("rule_no").isin(adding)).select(F.lit("add").alias("kind"), *shown)
    return views.unionByName(adds).join(titles.select("title", "item_id"), "title", "left").drop("title")


def menu_item_views(item_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Per menu item: views, adds, visitors and its rank by views; items without events have zeros.

    Events without an item share one row, whose rank is null.
    """
    per = item_rows.groupBy("item_id").agg(
        F.count(F.when(F.col("kind") == "view", True)).alias("views"),
        F.count(F.when(F.col("kind") == "add", True)).alias("add_clicks"),
        F.count_distinct("user_pseudo_id").alias("visitors"))
    items = titles.select("item_id").filter("item_id is not null").distinct()
    counted = items.join(per, "item_id", "left").unionByName(per.filter("item_id is null")).fillna(
        0, ["views", "add_clicks", "visitors"])
    # One row per item of the menu, so one task can rank them.
    order = Window.orderBy(F.col("item_id").isNull(), F.desc("views"), F.desc("add_clicks"), "item_id")
    rank = F.when(F.col("item_id").isNotNull(), F.row_number().over(order).cast("bigint"))
    return counted.select("item_id", "views", "add_clicks", "visitors", rank.alias("rank"))


def suggest_items(item_rows: DataFrame, k: int = 5) -> DataFrame:
    """For each item, the ``k`` others most often added to the tab in the same visit.

    Visits with the same set of items are counted before their pairs are formed, and a set holds no
    more than the menu has items.
    """
    adds = item_rows.filter((F.col("kind") == "add") & F.col("item_id").isNotNull()
                            & F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    baskets = (adds.groupBy("user_pseudo_id", "ga_session_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("visits")))
    pairs = (baskets.select("items", "visits", F.explode("items").alias("item_id"))
             .select("item_id", "visits", F.explode("items").alias("suggested_item_id"))
             .groupBy("item_id", "suggested_item_id").agg(F.sum("visits").alias("visits_together")))
    # An item's visits with itself are all its visits.
    own = pairs.filter("item_id = suggested_item_id").select("item_id", F.col("visits_together").alias("visits"))
    best = Window.partitionBy("item_id").orderBy(F.desc("visits_together"), "suggested_item_id")
    return (pairs.filter("item_id != suggested_item_id").withColumn("rank", F.row_number().over(best).cast("int"))
            .filter(F.col("rank") <= k).join(own, "item_id")
            .select("item_id", "rank", "suggested_item_id", "visits_together",
                    (F.col("visits_together") / F.col("visits")).alias("share")))
