"""Keyed tables and the streams that merge into them, on small rows invented here."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tabletrail.schemas import EVENT_PARAMS
from tabletrail.session import new_run_dir
from tabletrail.streaming.keyed import KeyedTable
from tabletrail.streaming.visits import stream_current_orders


def summed(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_merges_touch_only_their_buckets(spark):
    table = KeyedTable(spark, new_run_dir(spark, "keyed"), ["k"], buckets=8)
    assert table.read() is None and table.read("k string, n bigint").count() == 0
    assert table.merge(spark.createDataFrame([(str(i), 1) for i in range(100)], "k string, n bigint"), "first", summed)
    before = table._manifest()["folders"]
    assert table.merge(spark.createDataFrame([("7", 5), ("7", 1), (None, 2)], "k string, n bigint"), "second", summed)
    after = table._manifest()["folders"]
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    wanted = {str(i): 1 for i in range(100)} | {"7": 7, None: 2}
    assert {r["k"]: r["n"] for r in table.read().collect()} == wanted
    # A change that comes again, also under another session's table object, adds nothing.
    assert not KeyedTable(spark, table.root, ["k"]).merge(spark.createDataFrame([("7", 5)], "k string, n bigint"), "first", summed)
    assert not table.merge(spark.createDataFrame([("7", 5)], "k string, n bigint"), "second", summed)
    assert {r["k"]: r["n"] for r in table.read().collect()} == wanted


def test_a_merge_that_fails_changes_nothing(spark):
    table = KeyedTable(spark, new_run_dir(spark, "keyed"), ["k"])
    rows = spark.createDataFrame([("a", 1)], "k string, n bigint")
    table.merge(rows, "first", summed)
    with pytest.raises(Exception):
        table.merge(rows, "second", lambda r: r.withColumn("n", F.raise_error("stopped").cast("bigint")))
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    assert table.merge(rows, "second", summed) and table.read().first()["n"] == 2
    # Two writers that start from one version: the later one is refused.
    manifest = table._manifest()
    table._manifest = lambda: {**manifest, "version": manifest["version"] - 1}
    with pytest.raises(RuntimeError):
        table.merge(rows, "third", summed)


def test_late_events_correct_visits_and_restarts_add_nothing(spark):
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    visits = {(f"{v}.1", v): [(start + timedelta(minutes=rng.randrange(600)), rng.choice([None, 10, 11, 12])) for _ in range(8)] for v in range(12)}

    def event(user, visit, time, order):
        def entry(key, text=None, number=None):
            return (key, (text, number, None, None))
        params = [entry("page_location", "https://order.example.com/menus"), entry("ga_session_id", None, visit)]
        micros = int((time - datetime(1970, 1, 1)).total_seconds() * 1e6)
        return (micros, user, params + ([entry("myCurrentOrderId", str(order))] if order else []))
    rows = [event(*visit, *e) for visit, events in visits.items() for e in events]
    rows += [event("0.1", None, start, 10), event(None, 5, start, 10), rows[0], rows[1]]
    rng.shuffle(rows)
    schema = f"event_timestamp bigint, user_pseudo_id string, event_params {EVENT_PARAMS.simpleString()}"
    folder = new_run_dir(spark, "visit-events")

    def land(some):
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(folder)
    newest = max(t for events in visits.values() for t, _ in events)
    wanted = set()
    for (user, visit), events in visits.items():
        known = [(t, o) for t, o in events if o]
        last = max(t for t, _ in events)
        order = max(known, default=(None, None))
        wanted.add((user, visit, order[1], order[0], last, len({o for _, o in known}), last < newest - timedelta(minutes=30)))
    types = spark.createDataFrame([], schema).schema
    for part in (rows[:30], rows[30:60], rows[60:], []):
        if part:
            land(part)
        found = stream_current_orders(spark, folder, types, folder + "-progress", folder + "-result")
    assert {tuple(r) for r in found.collect()} == wanted
    # With its progress lost, the stream reads everything again.
    again = stream_current_orders(spark, folder, types, folder + "-progress-2", folder + "-result")
    assert {tuple(r) for r in again.collect()} == wanted
