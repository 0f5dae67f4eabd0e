"""The funnel in order and within a time limit, and rules for facts of one time, on facts invented here."""

import random
from datetime import datetime, timedelta
from itertools import product
from statistics import median

from tabletrail.operators import funnel, stats

START = datetime(2024, 1, 1)
STEPS = ("session_start", "menus", "tab")
SCHEMA = "user_pseudo_id string, store_id string, event_name string, uri string, event_time timestamp"


def shortest(events, position, limit):
    """Seconds of the shortest chain over ``position`` steps, trying all of them."""
    times = [[t for step, t in events if step == s] for s in STEPS[:position]]
    took = [c[-1] - c[0] for c in product(*times) if list(c) == sorted(c)]
    return min((t for t in took if t <= limit), default=None)


def test_ordered_funnel_equals_trying_all_chains(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", "hot", "hot", None]), rng.choice(["S1", "S2", None]), rng.choice([*STEPS, "other", None]), rng.randrange(0, 4000, 10))
            for _ in range(300)]
    rows += [("late", "S3", "other", 5)] + rows[:20]
    facts = spark.createDataFrame([(v, s, "session_start" if step == "session_start" else "Click", step, START + timedelta(seconds=t))
                                   for v, s, step, t in rows], SCHEMA)
    found = {(r["store_id"], r["position"]): r for r in funnel.ordered_funnel(facts, STEPS, limit_seconds=120).collect()}
    assert set(found) == {(s, p) for s in ("S1", "S2", "S3", None) for p in (1, 2, 3)}
    for (store, position), r in found.items():
        times = [shortest([(step, t) for v, s, step, t in rows if v == visitor and store in (None, s)], position, 120) for visitor in ("a", "b", "c", "hot", "late")]
        times = [t for t in times if t is not None]
        assert (r["step"], r["visitors"], r["median_seconds"]) == (STEPS[position - 1], len(times), median(times) if times else None)
        before = found[store, position - 1]["visitors"] if position > 1 else 0
        assert r["conversion"] == (len(times) / before if before else None)


def test_chains_are_looked_for_once(spark, capsys):
    facts = spark.createDataFrame([("v", "S1", "session_start", None, START)], SCHEMA)
    found = funnel.ordered_funnel(facts)
    found.explain()
    assert "RangeFrame" not in capsys.readouterr().out  # the windows over the steps
    assert found.filter("visitors = 1").count() == 2


def test_every_fact_of_a_click_can_be_drawn(spark):
    rows = [(i // 3, "btn_to_menu", 5, "Failed" if i % 3 else "Success") for i in range(300)]
    facts = spark.createDataFrame(rows, "event_seq bigint, css_label string, engagement_time_msec bigint, session_status string")
    assert sorted(r["count"] for r in stats.sample_cohorts(facts, n=150).groupBy("cohort").count().collect()) == [100, 150]
    assert stats.sample_cohorts(facts, n=1000).groupBy("cohort", "event_seq").count().filter("count = 2").count() == 100
