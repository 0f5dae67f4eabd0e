"""Cohort statistics against plain-Python recomputation on the prepared facts."""

import math
import statistics

import pytest

from student import quantile_975, two_sided_p
from tables import sf_dir
from tabletrail import jobs


@pytest.fixture(scope="module")
def facts(spark):
    return jobs.prepared_facts(spark, sf_dir("sf0.01")).select(
        "css_label", "session_status", "engagement_time_msec").collect()


def test_label_ttests_equal_brute_force(spark, facts):
    got = {r.css_label: r for r in jobs.label_ttests(spark, sf_dir("sf0.01")).collect()}
    groups = {}
    for r in facts:
        if r.css_label is None:
            continue
        g = groups.setdefault(r.css_label, {"Failed": [], "Success": []})
        if r.session_status in g:
            g[r.session_status].append(float(r.engagement_time_msec or 0))
    assert set(got) == set(groups)
    for label, g in groups.items():
        a, b = g["Failed"], g["Success"]
        row = got[label]
        assert (row.n_failed, row.n_success) == (len(a), len(b))
        df = len(a) + len(b) - 2
        if not a or not b or df < 1:
            assert row.t is None
            continue
        ss = sum((x - statistics.fmean(a)) ** 2 for x in a) + sum((x - statistics.fmean(b)) ** 2 for x in b)
        pooled = ss / df
        if pooled <= 0:
            assert row.t is None
            continue
        t = (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(pooled * (1 / len(a) + 1 / len(b)))
        assert row.t == pytest.approx(t, rel=1e-9, abs=1e-9)
        assert row.p_value == pytest.approx(two_sided_p(t, df), rel=1e-6, abs=1e-12)
        assert row.reject == (row.p_value < 0.05)


def test_mean_intervals_equal_brute_force(spark, facts):
    got = {r.session_status: r for r in jobs.engagement_mean_intervals(spark, sf_dir("sf0.01")).collect()}
    groups = {}
    for r in facts:
        if r.session_status is not None and r.engagement_time_msec is not None:
            groups.setdefault(r.session_status, []).append(float(r.engagement_time_msec))
    assert set(got) == set(groups)
    for status, xs in groups.items():
        row = got[status]
        assert row.n == len(xs) and row.mean == pytest.approx(statistics.fmean(xs))
        if len(xs) < 2:
            assert row.stddev is None and row.low is None and row.high is None
            continue
        sd = statistics.stdev(xs)
        half = quantile_975(len(xs) - 1) * sd / math.sqrt(len(xs))
        assert row.stddev == pytest.approx(sd, rel=1e-9)
        assert row.low == pytest.approx(statistics.fmean(xs) - half, rel=1e-9)
        assert row.high == pytest.approx(statistics.fmean(xs) + half, rel=1e-9)
