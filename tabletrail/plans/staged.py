"""The fact build run stage by stage, each stage saved as a typed Parquet table.

Each stage writes its result under its own folder of ``stage_dir`` and the next stage reads
it back. This

* cuts the lineage: a lost executor recomputes from the last saved stage, not from the raw
  exports, and a stopped run resumes after the last completed stage;
* computes every stage once, although later stages read it more than once (the audience
  selection and the per-order totals each need two passes over their input);
* keeps ids and microsecond timestamps exactly typed, which text checkpoints would not.

A stage is complete when its commit marker exists; stages never overwrite their input.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabletrail.functions.clicks import ClickRule, load_click_rules
from tabletrail.plans import build, prepare
from tabletrail.sources.files import child_names, exists, join_path, stage_done

STAGES = ("flat", "enriched", "audience", "facts")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _completed(path: str) -> str | None:
    """The completed output of a stage: its folder, or a later attempt's folder."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    for child in [name] + [c for c in child_names(parent) if c.startswith(name + ".attempt-")]:
        candidate = join_path(parent, child)
        if stage_done(candidate):
            return candidate
    return None


def _load_or_run(spark: SparkSession, path: str, compute) -> tuple[DataFrame, bool]:
    done = _completed(path)
    if done is not None:
        return spark.read.parquet(done), False
    # A folder left by an interrupted run is not reused or removed; a new attempt is written.
    target = path if not exists(path) else f"{path}.attempt-{uuid.uuid4().hex[:8]}"
    return _save(compute(), target), True


def run_staged_build(events: DataFrame, orders: DataFrame, sessions: DataFrame,
                     rules: DataFrame | Sequence[ClickRule], stage_dir: str,
                     stop_after: str | None = None, carry: Sequence[str] = ()) -> tuple[DataFrame | None, list[str]]:
    """Run (or resume) the three build stages under ``stage_dir``.

    Returns the facts (None when stopped early) and the names of the stages computed in this
    call; completed stages are read back, not recomputed.
    """
    spark = events.sparkSession
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}")
    if stop_after is None:
        done = _completed(join_path(stage_dir, "facts"))
        if done is not None:
            return spark.read.parquet(done), []
    computed: list[str] = []

    flat, ran = _load_or_run(spark, join_path(stage_dir, "flat"), lambda: build.flatten_events(events))
    computed += ["flat"] if ran else []
    if stop_after == "flat":
        return None, computed
    enriched, ran = _load_or_run(spark, join_path(stage_dir, "enriched"), lambda: build.enrich_flat(flat))
    computed += ["enriched"] if ran else []
    if stop_after == "enriched":
        return None, computed
    audience, ran = _load_or_run(spark, join_path(stage_dir, "audience"), lambda: build.select_audience(enriched))
    computed += ["audience"] if ran else []
    if stop_after == "audience":
        return None, computed
    def attach() -> DataFrame:
        compiled = load_click_rules(rules) if isinstance(rules, DataFrame) else list(rules)
        return build.attach_stage(audience, orders, sessions, compiled, carry)

    facts, ran = _load_or_run(spark, join_path(stage_dir, "facts"), attach)
    computed += ["facts"] if ran else []
    return facts, computed


def staged_facts(events: DataFrame, orders: DataFrame, sessions: DataFrame,
                 rules: DataFrame | Sequence[ClickRule], stage_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """The fact table, built (or resumed) under ``stage_dir``."""
    facts, _ = run_staged_build(events, orders, sessions, rules, stage_dir, carry=carry)
    return facts


def staged_prepared(facts: DataFrame, stage_dir: str, require_started: bool = True) -> DataFrame:
    """The prepared analysis facts, saved under ``stage_dir/prepared``."""
    spark = facts.sparkSession
    df, _ = _load_or_run(spark, join_path(stage_dir, "prepared"),
                         lambda: prepare.prepare_analysis_events(facts, require_started))
    return df


def completed_stage(stage_dir: str, name: str) -> str | None:
    """The folder of a completed stage under ``stage_dir``, or None."""
    return _completed(join_path(stage_dir, name))
