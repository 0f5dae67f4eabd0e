"""What changed in the site's tracking from one event export to the next.

Every export is profiled by counts of field values, which are summed up where the events lie. Only the
counts are compared, so the work after the first pass grows with the different values and not with the
events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.pages import page_uri
from tabletrail.functions.params import param_int, param_text

CATEGORIES = ("event_name", "device_category", "browser", "country", "uri")
NUMBERS = ("engagement_time_msec", "ga_session_number")


def field_counts(events: DataFrame) -> DataFrame:
    """(export_id, field, text, number, n): how many events have which value. For parameter keys, the events that have one."""
    named = events.select("export_id", "event_name", F.col("device.category").alias("device_category"), F.col("device.browser").alias("browser"),
                          F.col("geo.country").alias("country"), page_uri(param_text("page_location")).alias("uri"),
                          *[param_int(c).alias(c) for c in NUMBERS], F.array_distinct("event_params.key").alias("keys"))
    no_text, no_number = F.lit(None).cast("string").alias("text"), F.lit(None).cast("bigint").alias("number")
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), no_number) for c in CATEGORIES]
    fields += [F.struct(F.lit(c).alias("field"), no_text, F.col(c).alias("number")) for c in NUMBERS]
    keys = F.transform(F.coalesce("keys", F.array()), lambda k: F.struct(F.concat(F.lit("has "), k).alias("field"), F.lit("true").alias("text"), no_number))
    values = named.select("export_id", F.explode(F.concat(F.array(*fields), F.filter(keys, lambda k: k["field"].isNotNull()))).alias("f"))
    return values.groupBy("export_id", "f.field", "f.text", "f.number").agg(F.count(F.lit(1)).alias("n"))


def compare_exports(events: DataFrame) -> DataFrame:
    """Each export and field against the export before it: shares of missing values and the distance of the distributions.

    The distance is half the sum of all differences of shares for categories and parameter keys, and the
    greatest difference of the cumulated shares for numbers: 0 for equal distributions, at most 1. It is null
    for numbers that one of the two exports lacks.
    """
    sizes = events.groupBy("export_id").agg(F.count(F.lit(1)).alias("rows"))
    in_order = Window.orderBy("export_id")  # one row per export
    pairs = sizes.select("export_id", "rows", F.lag("export_id").over(in_order).alias("previous_export"),
                         F.lag("rows").over(in_order).alias("previous_rows")).filter("previous_export is not null")
    counts = field_counts(events)
    values = ["field", "text", "number"]
    now = counts.join(pairs, "export_id").select("export_id", *values, F.col("n").alias("a"), F.lit(0).alias("b"))
    before = (counts.withColumnRenamed("export_id", "previous_export").join(pairs, "previous_export")
              .select("export_id", *values, F.lit(0).alias("a"), F.col("n").alias("b")))
    both = now.unionByName(before).groupBy("export_id", *values).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))

    by_field = Window.partitionBy("export_id", "field")
    numeric, known = F.col("field").isin(*NUMBERS), F.col("number").isNotNull()
    up_to = by_field.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = both.select("*", *[F.sum(F.when(known, F.col(c)).otherwise(0)).over(w).alias(f"{name}_{c}")
                                for c in ("a", "b") for name, w in (("all", by_field), ("low", up_to))]).join(pairs, "export_id")
    share = {"a": F.col("a") / F.col("rows"), "b": F.col("b") / F.col("previous_rows")}
    is_key = F.col("field").startswith("has ")
    missing = F.when(numeric, ~known).otherwise(F.col("text").isNull())
    apart = F.abs(F.try_divide(F.col("low_a"), F.col("all_a")) - F.try_divide(F.col("low_b"), F.col("all_b")))
    return summed.groupBy("export_id", "previous_export", "field").agg(
        *[F.sum(F.when(missing, share[c]).otherwise(0.0)).alias(name) for c, name in (("a", "missing"), ("b", "previous_missing"))],
        # Events without a key differ by as much as those with it. Rounded, so that equal distributions give 0.
        F.round(F.when(F.first(numeric), F.max(F.when(known, apart)))
                .otherwise(F.sum(F.abs(share["a"] - share["b"])) / F.when(F.first(is_key), 1).otherwise(2)), 12).alias("distance"))
