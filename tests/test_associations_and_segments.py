"""Column associations against plain recomputation, customer segments, wide events and emptied partitions."""

import math
from collections import Counter

import numpy as np
import pytest

from tables import sf_dir
from tabletrail import jobs
from tabletrail.operators.associations import column_associations
from tabletrail.sources import catalog


def entropy(values):
    n = len(values)
    return -sum(c / n * math.log(c / n) for c in Counter(values).values())


def test_associations_equal_plain_formulas(spark):
    rng = np.random.default_rng(5)
    rows = [(int(x), int(x) * 2 + int(e), "ab"[x % 2] if e else None, "pqr"[(x + e) % 3], "same", 7)
            for x, e in zip(rng.integers(0, 20, 300), rng.integers(0, 4, 300))] + [(None, 3, "a", None, "same", 7)]
    numbers, categories = ("x", "y", "k"), ("c", "d", "s")
    df = spark.createDataFrame(rows, "x int, y int, c string, d string, s string, k int").select(*numbers, *categories)
    got = {(r["column_a"], r["column_b"]): r for r in column_associations(df, numbers, categories).collect()}
    assert len(got) == 30
    at = {name: i for i, name in enumerate(("x", "y", "c", "d", "s", "k"))}
    for (a, b), r in got.items():
        both = [(row[at[a]], row[at[b]]) for row in rows if row[at[a]] is not None and row[at[b]] is not None]
        left, right = zip(*both)
        if a in numbers and b in numbers:
            want = None if "k" in (a, b) else np.corrcoef(left, right)[0, 1]
        elif a in categories and b in categories:
            want = None if a == "s" else (entropy(left) + entropy(right) - entropy(both)) / entropy(left)
        else:
            number, group = (left, right) if a in numbers else (right, left)
            means = {g: np.mean([n for n, h in zip(number, group) if h == g]) for g in set(group)}
            spread = np.var(number) * len(number)
            want = None if spread == 0 else math.sqrt(sum((means[g] - np.mean(number)) ** 2 for g in group) / spread)
        assert r["n"] == len(both) and (r["value"] is None if want is None else r["value"] == pytest.approx(want, abs=1e-9)), (a, b)


def test_wide_events_have_a_column_for_every_key_and_slot(spark):
    wide = jobs.flatten_discovered_params(spark, sf_dir("sf0.001"))
    flat = jobs.flatten_event_params(spark, sf_dir("sf0.001"))
    found = {f"{r['key']}.{r['slot']}" for r in jobs.discover_param_keys(spark, sf_dir("sf0.001")).collect()}
    assert found <= set(wide.columns) and wide.count() == flat.count()
    same = wide.select("event_timestamp", "`page_location.string_value`").exceptAll(flat.select("event_timestamp", "page_location"))
    assert same.count() == 0


def test_a_load_without_rows_empties_its_partition(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "it's")], "x int, export_id string")
    catalog.replace_partitions(rows, "loads", "emptied")
    catalog.replace_partitions(rows.filter("x = 1"), "loads", "emptied", loaded=rows.filter("x != 2"))
    assert sorted(r["x"] for r in catalog.read_table(spark, "loads", "emptied").collect()) == [1, 2]


def test_loads_are_dealt_out_before_they_are_written(spark):
    rows = spark.range(0, 800, 1, 8).selectExpr("id", "id % 3 x")
    catalog.replace_partitions(rows, "loads", "dealt_out", "x")
    stored = catalog.read_table(spark, "loads", "dealt_out")
    assert (stored.count(), len(stored.inputFiles())) == (800, 3)
