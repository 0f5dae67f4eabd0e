"""Page paths that many failed dining sessions have in common."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.functions.pages import funnel_step, payment_uri
from tabletrail.operators.ordered import PLACE_BITS, previous_row
from tabletrail.session import save_and_reload

JOURNEY = ["user_pseudo_id", "ga_session_id", "filled_order_id"]


def journey_steps(enriched: DataFrame, current: DataFrame) -> DataFrame:
    """The pages of each journey, a visit's events for one order, whose session failed or succeeded.

    Neighbouring events of one page are one step, and so are copies of an event. Returns journey, failed,
    place (a number that orders the steps of a journey) and step.
    """
    outcomes = (current.filter(F.col("session_status").isin("Failed", "Success"))
                .select(F.col("order_id").alias("filled_order_id"), (F.col("session_status") == "Failed").alias("failed")))
    seen = (enriched.select(*JOURNEY, F.unix_micros("event_time").alias("at"), funnel_step(uri=payment_uri("uri")).alias("step"))
            .dropna().distinct().join(outcomes, "filled_order_id"))
    changes = previous_row(seen, JOURNEY, "at", "step", ["step"], "before", place="place").filter(~F.col("before.step").eqNullSafe(F.col("step")))
    return changes.select(F.struct(*JOURNEY).alias("journey"), "failed", "place", "step")


def following_steps(steps: DataFrame, pages: Sequence[str]) -> DataFrame:
    """For each step of a journey, by ``id``: where each of ``pages`` comes next, as an array of ids with nulls.

    The window is cut into the hours that ``place`` begins with, so that a journey with very many events is
    many small groups. What comes in later hours is told by the first step of each page in every hour.
    """
    hour = ["journey", "hour"]
    rows = steps.select("journey", "id", "step", "place", F.shiftright("place", PLACE_BITS).alias("hour"))
    on = [F.when(F.col("step") == page, F.col("id")) for page in pages]
    firsts = rows.groupBy(*hour).agg(F.count(F.lit(1)).alias("steps"), *[F.min_by(c, F.when(c.isNotNull(), F.col("place"))).alias(f"first_{i}") for i, c in enumerate(on)])

    def after(keys: list[str], order: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    later = firsts.select(*hour, *[F.last(f"first_{i}", True).over(after(["journey"], "hour")).alias(f"later_{i}") for i in range(len(on))])
    found = [F.coalesce(F.last(c, True).over(after(hour, "place")), F.col(f"later_{i}")) for i, c in enumerate(on)]
    return rows.join(later, hour).select("id", F.array(*found).cast("array<bigint>").alias("following"))


def frequent_failure_paths(steps: DataFrame, longest: int = 5, min_share: float = 0.1) -> DataFrame:
    """Paths of 2 to ``longest`` steps that at least ``min_share`` of the failed journeys contain.

    A journey contains a path if its steps occur in this order, with or without others between. Per path:
    page_1 and so on, the failed journeys with it, their share, the share of successful journeys, and lift,
    the ratio of both.

    Paths grow by one step at a time, and only frequent ones grow, as no path is commoner than its beginning.
    Whether a journey contains a longer path depends only on where it first completes the shorter one, and
    on where the added page comes next from there. The latter is worked out once for every step, so a path
    grows by a lookup. Few pages are frequent: at most the mean number of different pages in a failed journey,
    divided by ``min_share``.
    """
    steps = save_and_reload(steps.withColumn("id", F.monotonically_increasing_id()), "journey-steps")
    totals = {r["failed"]: r["n"] for r in steps.groupBy("failed").agg(F.count_distinct("journey").alias("n")).collect()}
    failed, successful = totals.get(True, 0), totals.get(False, 0)

    def frequent(ends: DataFrame) -> DataFrame:
        counts = ends.groupBy("path").agg(F.count_if("failed").alias("failed_journeys"), F.count_if(~F.col("failed")).alias("successes"))
        return counts.filter(F.col("failed_journeys") / F.lit(max(failed, 1)) >= min_share).filter("failed_journeys > 0")

    firsts = save_and_reload(steps.groupBy("journey", "failed", F.col("step").alias("path")).agg(F.min_by("id", "place").alias("end")), "path-ends")
    pages = sorted(r["path"] for r in frequent(firsts).collect())
    names = F.array(*[F.lit(page) for page in pages]).cast("array<string>")
    following = save_and_reload(following_steps(steps.filter(F.col("step").isin(pages)), pages), "following-steps")
    # From here on, a path is an array of positions in ``pages``.
    ends = firsts.filter(F.col("path").isin(pages)).select("failed", F.array(F.array_position(names, F.col("path")).cast("int") - 1).alias("path"), "end")
    levels = []
    for length in range(2, longest + 1):
        longer = (ends.join(following, F.col("end") == F.col("id")).select("failed", "path", F.posexplode("following").alias("page", "end"))
                  .filter("end is not null").select("failed", F.concat("path", F.array("page")).alias("path"), "end"))
        ends = save_and_reload(longer, "path-ends") if length < longest else longer
        levels.append(save_and_reload(frequent(ends), "frequent-paths"))
        ends = ends.join(levels[-1].select("path"), "path", "left_semi")
    paths = levels[0]
    for level in levels[1:]:
        paths = paths.unionByName(level)
    share, other = F.col("failed_journeys") / F.lit(max(failed, 1)), F.col("successes") / F.lit(successful or None).cast("double")
    return paths.select(*[F.get(names, F.get("path", F.lit(i))).alias(f"page_{i + 1}") for i in range(longest)], "failed_journeys",
                        share.alias("failed_share"), other.alias("success_share"), F.when(other > 0, share / other).alias("lift"))
