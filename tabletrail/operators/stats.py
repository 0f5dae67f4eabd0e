"""Cohort sampling, t-tests, confidence intervals, column profiles and approximate quantiles.

Tests are computed from per-cohort ``count``, ``avg`` and ``var_samp`` (partial
aggregates), so no cohort's values are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletrail.functions.labels import is_transition
from tabletrail.functions.stats import pooled_t, t_quantile_975, two_sided_p
from tabletrail.session import save_and_reload

COHORTS = ("Failed", "Success")
SAMPLE_SIZE = 3000
ALPHA = 0.05


def _transition_facts(prepared: DataFrame, cohorts: tuple[str, ...]) -> DataFrame:
    """Transition facts of the given outcomes; missing engagement counts as 0."""
    return (prepared.filter(is_transition("css_label") & F.col("session_status").isin(list(cohorts)))
            .select(F.col("session_status").alias("cohort"), "event_seq",
                    F.coalesce("engagement_time_msec", F.lit(0)).alias("engagement_time_msec")))


def _draw(facts: DataFrame, names: list[str], n: int, seed: int, cohorts: tuple[str, ...]) -> DataFrame:
    """Up to n rows per cohort: those with the smallest pseudo-random keys from the seed and ``names``.

    They are a uniform sample, and the same seed draws the same rows. ``orderBy().limit`` is a
    distributed top-k: each task keeps its n best before anything is shuffled.
    """
    key = F.xxhash64(F.lit(seed), *names)
    parts = [facts.filter(F.col("cohort") == c).orderBy(key, *names).limit(n) for c in cohorts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_cohorts(prepared: DataFrame, n: int = SAMPLE_SIZE, seed: int = 0,
                   cohorts: tuple[str, ...] = COHORTS) -> DataFrame:
    """A seeded uniform sample without replacement of up to n transition clicks per outcome.

    The facts are sampled: a click that became several of them, one for each order or session row that it
    matched, counts as often and can be drawn as often.
    """
    copies = Window.partitionBy("cohort", "event_seq").orderBy("engagement_time_msec")
    clicks = _transition_facts(prepared, cohorts).withColumn("copy", F.row_number().over(copies))
    return _draw(clicks, ["event_seq", "copy"], n, seed, cohorts).drop("copy")


def _cohort_aggs(value, status, first: str, second: str):
    return [
        F.count(F.when(status == first, value)).alias("n_1"),
        F.avg(F.when(status == first, value)).alias("m_1"),
        F.var_samp(F.when(status == first, value)).alias("v_1"),
        F.count(F.when(status == second, value)).alias("n_2"),
        F.avg(F.when(status == second, value)).alias("m_2"),
        F.var_samp(F.when(status == second, value)).alias("v_2"),
    ]


def _test_columns(alpha: float):
    t, df = pooled_t(F.col("n_1"), F.col("m_1"), F.col("v_1"), F.col("n_2"), F.col("m_2"), F.col("v_2"))
    p = two_sided_p(t, df)
    return [F.col("n_1").alias("n_failed"), F.col("n_2").alias("n_success"),
            F.col("m_1").alias("mean_failed"), F.col("m_2").alias("mean_success"),
            t.alias("t"), df.cast("bigint").alias("df"), p.alias("p_value"), (p < F.lit(alpha)).alias("reject")]


def two_sample_ttest(sample: DataFrame, alpha: float = ALPHA, value: str = "engagement_time_msec",
                     cohort: str = "cohort", first: str = "Failed", second: str = "Success") -> DataFrame:
    """One row: pooled-variance two-sided t-test of ``first`` minus ``second``."""
    stats = sample.agg(*_cohort_aggs(F.col(value), F.col(cohort), first, second))
    return stats.select(*_test_columns(alpha))


def transition_ttest(prepared: DataFrame, n: int = SAMPLE_SIZE, seed: int = 0, alpha: float = ALPHA) -> DataFrame:
    """Sampled transition-click engagement, failed versus successful sessions.

    The sample is drawn from all facts: copies of one click are numbered and drawn independently.
    """
    columns = ["cohort", "event_seq", "engagement_time_msec"]
    copies = _transition_facts(prepared, COHORTS).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    facts = copies.select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return two_sample_ttest(_draw(facts, ["event_seq", "engagement_time_msec", "copy"], n, seed, COHORTS), alpha)


def label_ttests(prepared: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Failed-versus-success t-test of engagement for every label, over all facts."""
    value = F.coalesce("engagement_time_msec", F.lit(0))
    stats = (prepared.filter(F.col("css_label").isNotNull())
             .groupBy("css_label").agg(*_cohort_aggs(value, F.col("session_status"), "Failed", "Success")))
    return stats.select("css_label", *_test_columns(alpha))


def engagement_mean_intervals(prepared: DataFrame) -> DataFrame:
    """Mean engagement per outcome with a two-sided 95% Student t confidence interval."""
    per = (prepared.filter(F.col("engagement_time_msec").isNotNull() & F.col("session_status").isNotNull())
           .groupBy("session_status")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("engagement_time_msec").alias("mean"),
                F.stddev_samp("engagement_time_msec").alias("sd")))
    ok = F.col("n") >= 2
    q = t_quantile_975((F.col("n") - 1).cast("double"))
    half = q * F.col("sd") / F.sqrt(F.col("n").cast("double"))
    return per.select("session_status", "n", "mean", F.when(ok, F.col("sd")).alias("stddev"),
                      F.when(ok, F.col("mean") - half).alias("low"), F.when(ok, F.col("mean") + half).alias("high"))


def approx_engagement_quantiles(prepared: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of engagement per label, with rank error at most n/accuracy."""
    q = F.percentile_approx("engagement_time_msec", [0.5, 0.9], accuracy)
    return (prepared.filter(F.col("css_label").isNotNull() & F.col("engagement_time_msec").isNotNull())
            .groupBy("css_label").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("css_label", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(long: DataFrame, probs=QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group of ``long`` (columns ``column`` and ``value``), by linear
    interpolation between the order statistics at position (n - 1) * p.

    No group's values are gathered in one place: values are counted (partial
    aggregation), the distinct (column, value) counts are range-partitioned and summed in
    order within each range, earlier ranges contribute an offset (one row per range and
    column), and the few wanted ranks are picked by joining a table of at most
    ``columns x probabilities x 2`` rows.
    """
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # Saved, as range bounds are sampled: a second computation could cut the ranges differently.
    ranged = save_and_reload(counts.repartitionByRange(n_parts, "column", "value")
                             .withColumn("__pid", F.spark_partition_id()), "value-ranges")
    within = Window.partitionBy("__pid", "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__cum", F.sum("n").over(within))
    totals = local.groupBy("__pid", "column").agg(F.sum("n").alias("__part_n"))
    earlier = Window.partitionBy("column").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", "column", F.coalesce(F.sum("__part_n").over(earlier), F.lit(0)).alias("__off"),
                            F.sum("__part_n").over(Window.partitionBy("column")).alias("__total"))
    cum = (local.join(offsets, ["__pid", "column"])
           .select("column", "value", (F.col("__off") + F.col("__cum")).alias("__end"),
                   (F.col("__off") + F.col("__cum") - F.col("n")).alias("__start"), "__total"))
    sizes = offsets.select("column", "__total").distinct()
    # Wanted ranks: a handful per column.
    wanted = sizes.select("column", "__total", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), F.lit(p).alias("p")) for i, p in enumerate(probs)])).alias("w"))
    wanted = wanted.select("column", "w.q", ((F.col("__total") - 1) * F.col("w.p")).alias("pos"))
    ranks = wanted.select("column", "q", "pos", F.explode(F.array(F.floor("pos"), F.ceil("pos"))).alias("rank"))
    hits = cum.join(ranks, "column").filter(
        (F.col("__start") <= F.col("rank")) & (F.col("rank") < F.col("__end")))
    per_q = hits.groupBy("column", "q", "pos").agg(F.min(F.struct("rank", "value")).alias("lo"),
                                                   F.max(F.struct("rank", "value")).alias("hi"))
    frac = F.col("pos") - F.floor("pos")
    value = F.col("lo.value") + frac * (F.col("hi.value") - F.col("lo.value"))
    return (per_q.groupBy("column")
            .agg(*[F.max(F.when(F.col("q") == i, value)).alias(f"q{i}") for i in range(len(probs))]))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing and distinct counts, range as text, and for numeric
    columns mean, sample standard deviation and exact quartiles; the most frequent value.

    The measures are one wide aggregate (a single scan with partial aggregation); value
    frequencies come from one group-by over (column, value) of the unpivoted table, and the
    quartiles from ``exact_quantiles``.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NUMERIC)
        aggs += [F.count(c).alias(f"nn{i}"), F.min(c).cast("string").alias(f"mn{i}"),
                 F.max(c).cast("string").alias(f"mx{i}")]
        if numeric:
            dc = c.cast("double")
            aggs += [F.avg(dc).alias(f"av{i}"), F.stddev_samp(dc).alias(f"sd{i}")]
    wide = df.agg(*aggs)
    numeric_fields = [f for f in fields if isinstance(f.dataType, NUMERIC)]
    quartiles = None
    if numeric_fields:
        long_num = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("double").alias("value"))
            for f in numeric_fields])).alias("kv")).select("kv.column", "kv.value").filter(F.col("value").isNotNull())
        quartiles = exact_quantiles(long_num).select(
            F.col("column").alias("__qcol"), F.col("q0").alias("__q1"), F.col("q1").alias("__q2"),
            F.col("q2").alias("__q3"))
    per_col = []
    for i, f in enumerate(fields):
        numeric = isinstance(f.dataType, NUMERIC)
        none = F.lit(None).cast("double")
        per_col.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col("__rows").alias("rows"), (F.col("__rows") - F.col(f"nn{i}")).alias("missing"),
            F.col(f"mn{i}").alias("min_text"), F.col(f"mx{i}").alias("max_text"),
            (F.col(f"av{i}") if numeric else none).alias("mean"),
            (F.col(f"sd{i}") if numeric else none).alias("stddev"),
))
    measures = wide.select(F.explode(F.array(*per_col)).alias("m")).select("m.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f"`{f.name}`").cast("string").alias("value"))
        for f in fields])).alias("kv")).select("kv.column", "kv.value").filter(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    tops = (freq.groupBy(F.col("column").alias("__col"))
            .agg(F.count(F.lit(1)).alias("distinct_values"),
                 F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("top")))
    joined = measures.join(tops, measures["column"] == tops["__col"], "left")
    if quartiles is not None:
        joined = joined.join(quartiles, joined["column"] == quartiles["__qcol"], "left")
    else:
        joined = joined.select("*", *[F.lit(None).cast("double").alias(f"__q{i}") for i in range(1, 4)])
    return joined.select("column", "spark_type", "rows", "missing",
                         F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                         "min_text", "max_text", "mean", "stddev", F.col("__q1").alias("q1"),
                         F.col("__q2").alias("median"), F.col("__q3").alias("q3"),
                         F.col("top.v").alias("top_value"), (-F.col("top.neg")).cast("bigint").alias("top_count"))
