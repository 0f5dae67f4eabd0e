"""Click labelling over raw history, rule maintenance reports and frequent click paths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.clicks import (PATH_SEPARATOR, ClickRule, click_path, matching_rule, part_columns,
                                         rule_holds, rule_label)
from tabletrail.functions.pages import page_uri
from tabletrail.functions.params import param_text
from tabletrail.operators.ordered import global_position
from tabletrail.schemas import CLICK_PIECES


def click_rows(events: DataFrame) -> DataFrame:
    """Raw ``Click`` events with a page: page name, selector path and the rule text."""
    ev = events.select("*", param_text("page_location").alias("__url"),
                       *[param_text(k).alias(k) for k in CLICK_PIECES])
    ev = ev.filter((F.col("event_name") == "Click") & F.col("__url").isNotNull())
    ev = ev.withColumn("uri", page_uri("__url")).withColumn("css_path", click_path())
    return ev.withColumn("__text", F.concat(F.col("uri"), F.lit(PATH_SEPARATOR), F.col("css_path")))


def click_paths(events: DataFrame) -> DataFrame:
    """The selector path of every raw ``Click`` event (pieces concatenated, missing as '')."""
    pieces = [param_text(k).alias(k) for k in CLICK_PIECES]
    return (events.filter(F.col("event_name") == "Click").select(*pieces)
            .select(click_path().alias("css_path")))


def labelled_clicks(events: DataFrame, rules: Sequence[ClickRule]) -> DataFrame:
    """Raw ``Click`` events with a page, all their columns, and the page name, path, rule and label."""
    rows = click_rows(events)
    parts = part_columns(F.col("__text"))
    rows = rows.select("*", parts["last"].alias("__last"), parts["id"].alias("__id"))
    cols = {"path": F.col("__text"), "last": F.col("__last"), "id": F.col("__id")}
    rule_no = matching_rule(F.col("__text"), rules, cols)
    labelled = rows.withColumn("rule_no", rule_no.cast("int"))
    return labelled.withColumn("label", rule_label(F.col("rule_no"), rules, F.col("__text")))


def label_click_history(events: DataFrame, rules: Sequence[ClickRule]) -> DataFrame:
    """Every historical click relabelled with the given rule table."""
    return labelled_clicks(events, rules).select("export_id", "event_timestamp", "user_pseudo_id", "uri", "css_path", "rule_no", "label")


def unmatched_click_paths(history: DataFrame) -> DataFrame:
    """Click paths no rule names, with clicks and visitors, ranked by clicks."""
    per = (history.filter(F.col("rule_no").isNull())
           .groupBy("uri", "css_path")
           .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_pseudo_id").alias("visitors")))
    return global_position(per, [F.desc("clicks"), F.asc("uri"), F.asc("css_path")], "rank")


def rule_hit_counts(events: DataFrame, rules: Sequence[ClickRule], rules_df: DataFrame) -> DataFrame:
    """Per rule: clicks it names (first to hold), clicks on which it holds, and whether it is
    shadowed by earlier rules (holds somewhere, names nothing)."""
    rows = click_rows(events)
    cols = {"path": F.col("__text"), **{k: v for k, v in part_columns(F.col("__text")).items() if k != "path"}}
    held = F.array(*[F.when(F.coalesce(rule_holds(r, F.col("__text"), cols), F.lit(False)), F.lit(r.rule_no)) for r in rules])
    # Clicks on which the same rules hold are counted together; their rules are told apart afterwards.
    alike = rows.groupBy(held.alias("held")).agg(F.count(F.lit(1)).alias("n")).select(F.array_compact("held").alias("held"), "n")
    # The outer explode keeps Spark from testing every click for an empty list first, which would
    # repeat all rules and lookups in a filter on the raw events.
    exploded = alike.select(F.explode_outer("held").alias("rule_no"), F.get("held", F.lit(0)).alias("first"), "n")
    counts = (exploded.filter("rule_no is not null").groupBy("rule_no")
              .agg(F.sum("n").alias("holds"), F.sum(F.when(F.col("rule_no") == F.col("first"), F.col("n"))).alias("hits")))
    base = rules_df.select(F.col("rule_no").cast("int").alias("rule_no"), "label")
    out = base.join(counts, "rule_no", "left")
    hits = F.coalesce("hits", F.lit(0)).cast("bigint")
    holds = F.coalesce("holds", F.lit(0)).cast("bigint")
    return out.select("rule_no", "label", hits.alias("hits"), holds.alias("holds"),
                      ((holds > 0) & (hits == 0)).alias("shadowed"))


# --- frequent click paths (Misra-Gries summaries) --------------------------------------

def _reduce_counters(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries reduction: keep the ``counters`` largest counts minus the next one."""
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def _partition_summary(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            vc = batch["css_path"].value_counts(dropna=False)
            total = vc if total is None else total.add(vc, fill_value=0)
            if len(total) > 4 * counters:
                total = _reduce_counters(total, counters)
        if total is not None:
            total = _reduce_counters(total, counters)
            yield pd.DataFrame({"css_path": total.index.astype(object), "n": total.values.astype("int64")})
    return summarize


def approx_top_click_paths(paths: DataFrame, k: int = 100, counters: int = 20000) -> DataFrame:
    """The k most frequent values of ``css_path``, estimated in one pass.

    Each task keeps a Misra-Gries summary of at most ``counters`` paths; summaries are
    merged by summing and reduced once more. Every estimate is a lower bound within
    N / (counters + 1) of the true count (N = all rows), so any path above that share is
    found. Only the summaries are shuffled, never the raw paths.
    """
    partial = paths.select("css_path").mapInPandas(_partition_summary(counters), "css_path string, n long")
    merged = partial.groupBy("css_path").agg(F.sum("n").alias("n"))
    top = merged.orderBy(F.desc("n"), F.asc("css_path")).limit(counters + 1)
    # The (counters+1)-th merged count is subtracted from every kept counter.
    cut = top.select(F.when(F.count(F.lit(1)) > counters, F.min("n")).otherwise(F.lit(0))).scalar()
    est = top.select("css_path", (F.col("n") - cut).alias("clicks_approx")).filter(F.col("clicks_approx") > 0)
    return est.orderBy(F.desc("clicks_approx"), F.asc("css_path")).limit(k)
