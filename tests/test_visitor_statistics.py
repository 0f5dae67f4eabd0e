"""Intervals and visitor counts against plain recomputation, on facts invented here."""

from datetime import datetime, timedelta

import numpy as np

from tabletrail.operators import active_visitors, gap_intervals


def test_gap_interval_lies_where_plain_resampling_puts_it(spark):
    rng = np.random.default_rng(2)
    rows = []
    for v in range(60):
        slow = rng.normal(0, 400)  # a visitor's clicks resemble each other
        rows += [(f"v{v}", "btn_to_menu", int(3000 + slow + rng.normal(0, 50) + 300 * failed), ("Success", "Failed")[failed])
                 for failed in (0, 1) for _ in range(rng.integers(0, 9))]
    rows += [("v1", "btn_to_menu", None, "Failed"), ("v1", "btn_to_tab", 5, "Failed"), ("v1", "other", 5, "Failed"), ("v2", "btn_to_menu", 5, None)]
    facts = spark.createDataFrame(rows, "user_pseudo_id string, css_label string, engagement_time_msec bigint, session_status string")
    found, = gap_intervals.transition_gap_intervals(facts.repartition(3), seed=7).collect()
    assert found == gap_intervals.transition_gap_intervals(facts.repartition(5), seed=7).first()

    used = [r for r in rows if r[1] == "btn_to_menu" and r[2] is not None and r[3]]
    value, failed = np.array([r[2] for r in used], float), np.array([r[3] == "Failed" for r in used])
    of = np.array([int(r[0][1:]) for r in used])
    assert found["visitors_failed"] == len(set(of[failed])) and found["visitors_success"] == len(set(of[~failed]))
    assert abs(found["difference"] - (value[failed].mean() - value[~failed].mean())) < 1e-6
    weights = rng.poisson(1, (20_000, 60))[:, of]
    plain = [(weights[:, c] @ value[c]) / weights[:, c].sum(axis=1) for c in (failed, ~failed)]
    plain = plain[0] - plain[1]
    assert 0.005 < (plain < found["low"]).mean() < 0.045 and 0.955 < (plain < found["high"]).mean() < 0.995


def test_draws_are_poisson():
    draws = gap_intervals.poisson_draws(np.arange(400, dtype=np.int64) - 200, 500)
    assert abs(draws.mean() - 1) < 0.01 and abs(draws.var() - 1) < 0.02 and draws.max() < 12


def test_summaries_give_large_counts_within_their_error(spark):
    start = datetime(2024, 1, 1, 15)  # 23:00 local time
    facts = spark.range(60_000).selectExpr("concat('v', id % 40000) as user_pseudo_id", "if(id % 2 = 0, 'a', 'b') as store_id", "id").crossJoin(
        spark.createDataFrame([(start,), (start + timedelta(days=8),)], "event_time timestamp"))
    facts = facts.filter(f"event_time = timestamp'{start}' or id % 40000 < 20000")
    rows = {(str(r["day"]), r["store_id"]): r for r in active_visitors.store_active_visitors(active_visitors.visitor_summaries(facts)).collect()}
    assert len(rows) == 9 * 3
    first, last, between = rows["2024-01-01", None], rows["2024-01-09", None], rows["2024-01-05", None]
    for got, true in ((first["visitors_1d"], 40_000), (last["visitors_1d"], 20_000), (last["visitors_28d"], 40_000), (last["returning_7d"], 20_000)):
        assert abs(got - true) < 0.04 * true
    assert between["visitors_1d"] == 0 and between["visitors_7d"] == first["visitors_1d"]
