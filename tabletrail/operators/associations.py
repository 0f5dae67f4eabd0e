"""How strongly the columns of the facts are associated, pair by pair.

Every measure follows from counts and sums per distinct value or pair of values, so facts are
aggregated where they lie and only those sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBERS = ("engagement_time_msec", "engagement_msec_total", "party_size", "ga_session_number")
CATEGORIES = ("event_name", "uri", "css_label", "order_status", "login_status", "session_status", "member_type", "store_id")


def _pair_rows(df: DataFrame, pairs: list[tuple[str, str]], types: tuple[str, str], *keep: str) -> DataFrame:
    """A row (column_a, column_b, a, b) for each row and pair of columns that are both set."""
    structs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(a).cast(types[0]).alias("a"), F.col(b).cast(types[1]).alias("b")) for a, b in pairs]
    return df.select(F.explode(F.array(*structs)).alias("p"), *keep).select("p.*", *keep).filter("a is not null and b is not null")


def correlations(facts: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Pearson's r of each pair of numbers; null if one of them is constant."""
    per = _pair_rows(facts, list(combinations(numbers, 2)), ("double", "double")).groupBy("column_a", "column_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("a", "b").alias("shared"), F.stddev_pop("a").alias("sd_a"), F.stddev_pop("b").alias("sd_b"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varies"))
    return per.select("column_a", "column_b", "n", F.when(F.col("varies"), F.col("shared") / F.col("sd_a") / F.col("sd_b")).alias("value"))


def correlation_ratios(facts: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """The share of a number's spread that lies between the categories, as its square root."""
    groups = _pair_rows(facts, list(product(numbers, categories)), ("double", "string")).groupBy("column_a", "column_b", "b").agg(
        F.count(F.lit(1)).alias("n"), F.avg("a").alias("mean"), F.var_pop("a").alias("spread"),
        F.min("a").alias("low"), F.max("a").alias("high"))
    # The spread of the means, weighted by n, is taken around the overall mean.
    overall = groups.groupBy("column_a", "column_b").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2))
    within = F.sum(F.col("n") * F.col("spread"))
    return groups.join(overall, ["column_a", "column_b"]).groupBy("column_a", "column_b").agg(
        F.sum("n").alias("n"), F.when(F.min("low") < F.max("high"), F.sqrt(between / (between + within))).alias("value"))


def uncertainty_coefficients(facts: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Theil's U in both directions: how much of the first column's entropy the second explains."""
    combined = facts.groupBy(*categories).agg(F.count(F.lit(1)).alias("n"))
    joint = _pair_rows(combined, list(combinations(categories, 2)), ("string", "string"), "n")
    counts = joint.groupingSets([["column_a", "column_b", "a", "b"], ["column_a", "column_b", "a"], ["column_a", "column_b", "b"]],
                                "column_a", "column_b", "a", "b").agg(F.sum("n").alias("n"))
    both, only_a, only_b = F.col("a").isNotNull() & F.col("b").isNotNull(), F.col("b").isNull(), F.col("a").isNull()

    def entropy(level: Column) -> Column:
        n = F.when(level, F.col("n"))
        return F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)
    per = counts.groupBy("column_a", "column_b").agg(
        F.sum(F.when(both, F.col("n"))).alias("n"), entropy(both).alias("h"), entropy(only_a).alias("h_a"), entropy(only_b).alias("h_b"),
        F.count(F.when(only_a, True)).alias("values_a"), F.count(F.when(only_b, True)).alias("values_b"))
    shared = F.col("h_a") + F.col("h_b") - F.col("h")
    one = per.select("column_a", "column_b", "n", F.when(F.col("values_a") > 1, shared / F.col("h_a")).alias("value"))
    other = per.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "n",
                       F.when(F.col("values_b") > 1, shared / F.col("h_b")).alias("value"))
    return one.unionByName(other)


def column_associations(facts: DataFrame, numbers: Sequence[str] = NUMBERS, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """One row per ordered pair of different columns: the measure, n (rows with both set) and its value.

    The measure is ``correlation`` for two numbers, ``theils_u`` for two categories and
    ``correlation_ratio`` for one of each. The value is null where a constant column leaves it open.
    """
    even = correlations(facts, numbers).unionByName(correlation_ratios(facts, numbers, categories))
    turned = even.select(F.col("column_a").alias("column_b"), F.col("column_b").alias("column_a"), "n", "value")
    found = even.unionByName(turned).unionByName(uncertainty_coefficients(facts, categories))
    columns = [*numbers, *categories]
    pairs = [(a, b, "correlation" if a in numbers and b in numbers else "theils_u" if a in categories and b in categories
              else "correlation_ratio") for a, b in product(columns, columns) if a != b]
    named = facts.sparkSession.createDataFrame(pairs, "column_a string, column_b string, measure string")
    return named.join(found, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", "measure", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "value")
