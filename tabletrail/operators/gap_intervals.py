"""How sure the engagement gap of each transition button is, with visitors as the unit.

The clicks of one visitor resemble each other, so resampling clicks would make the interval too
narrow. Here each visitor's facts all count w times, w drawn from the Poisson distribution with mean 1.
The draws come from a hash of seed, visitor and resample, so all resamples are summed up in one pass,
wherever a visitor's facts lie, and give the same result each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.labels import is_transition

RESAMPLES = 4000
_ROWS = 256  # visitors whose draws are held at once
_SUMS = ("n_failed", "sum_failed", "n_success", "sum_success")
#: Chances of at most 0, 1, 2 ... for a Poisson variable with mean 1.
_CHANCES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def poisson_draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """One draw for each key (a 64-bit hash) and resample."""
    h = keys.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_CHANCES, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53), side="right")


def _resampled(resamples: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}  # one small table per button
        for batch in batches:
            rows = batch.to_pandas()
            for first in range(0, len(rows), _ROWS):
                some = rows.iloc[first:first + _ROWS]
                draws = poisson_draws(some["key"].to_numpy(), resamples).astype(np.float64)
                for label, places in some.reset_index(drop=True).groupby("css_label").groups.items():
                    # Whole numbers far below 2 ** 53, so their order doesn't matter.
                    added = draws[places].T @ some[list(_SUMS)].to_numpy(np.float64)[places]
                    totals[label] = totals.get(label, 0) + added
        for label, sums in totals.items():
            out = pd.DataFrame(sums.astype(np.int64), columns=list(_SUMS)).assign(css_label=label, resample=np.arange(resamples))
            yield pa.RecordBatch.from_pandas(out[["css_label", "resample", *_SUMS]], preserve_index=False)
    return run


def transition_gap_intervals(prepared: DataFrame, seed: int = 0, resamples: int = RESAMPLES) -> DataFrame:
    """Per transition button seen in failed and successful sessions: visitors, the difference of mean engagement (failed
    minus successful, in ms) and its 95% interval. Facts without engagement don't count. A resample that leaves a
    button without facts of an outcome says nothing about it."""
    facts = prepared.filter(is_transition("css_label") & F.col("session_status").isin("Failed", "Success") & F.col("engagement_time_msec").isNotNull())
    of = {name: F.when(F.col("session_status") == status, F.col("engagement_time_msec")) for name, status in (("failed", "Failed"), ("success", "Success"))}
    sums = [agg for name, value in of.items() for agg in (F.count(value).alias(f"n_{name}"), F.coalesce(F.sum(value), F.lit(0)).alias(f"sum_{name}"))]
    visitors = facts.groupBy("css_label", "user_pseudo_id").agg(*sums)
    difference = F.try_divide(F.col("sum_failed"), F.col("n_failed")) - F.try_divide(F.col("sum_success"), F.col("n_success"))
    found = visitors.groupBy("css_label").agg(
        F.count_if(F.col("n_failed") > 0).alias("visitors_failed"), F.count_if(F.col("n_success") > 0).alias("visitors_success"),
        *[F.sum(c).alias(c) for c in _SUMS]).select("css_label", "visitors_failed", "visitors_success", difference.alias("difference"))
    drawn = visitors.select("css_label", F.xxhash64(F.lit(seed), "user_pseudo_id").alias("key"), *_SUMS).mapInArrow(
        _resampled(resamples), "css_label string, resample bigint, " + ", ".join(f"{c} bigint" for c in _SUMS))
    spread = (drawn.groupBy("css_label", "resample").agg(*[F.sum(c).alias(c) for c in _SUMS]).select("css_label", difference.alias("d"))
              .groupBy("css_label").agg(F.percentile("d", F.array(F.lit(0.025), F.lit(0.975))).alias("ends")))
    return found.filter("difference is not null").join(spread, "css_label").select(
        "css_label", "visitors_failed", "visitors_success", "difference", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
