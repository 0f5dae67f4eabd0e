"""Frequent page paths, against trying every path of every journey, on journeys invented here."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tabletrail.operators import paths

START = datetime(2024, 1, 1)
EVENTS = "user_pseudo_id string, ga_session_id bigint, filled_order_id bigint, event_name string, uri string, event_time timestamp"


def test_paths_equal_trying_all(spark):
    rng = random.Random(11)
    rows, outcomes = [], {o: ("Failed", "Success", "Failed", None, "failed")[o % 5] for o in range(30)}
    for order in range(30):
        for visit in range(2):
            for _ in range(60 if order == 2 else rng.randrange(9)):
                page = rng.choice(["menus", "tab", "?resultCode=1", "payment/x", "help", "scan"])
                rows.append((f"v{order % 4}", visit, order, "session_start" if page == "scan" else "Click", page, START + timedelta(minutes=rng.randrange(300))))
    odd = [(None, 1, 0, "Click", "menus", START), ("v", None, 0, "Click", "menus", START), ("v", 1, None, "Click", "menus", START)]
    events = spark.createDataFrame(rows + rows[::3] + odd, EVENTS)
    current = spark.createDataFrame(list(outcomes.items()), "order_id bigint, session_status string")

    journeys = {}
    for visitor, visit, order, name, page, at in rows:
        step = "session_start" if name == "session_start" else "payment/approval" if page[0] in "?p" else page
        if outcomes[order] in ("Failed", "Success"):
            journeys.setdefault((visitor, visit, order), set()).add((at, step))
    counts, totals = {True: Counter(), False: Counter()}, Counter()
    for (_, _, order), seen in journeys.items():
        pages = [step for _, step in sorted(seen)]
        pages = [p for i, p in enumerate(pages) if i == 0 or p != pages[i - 1]]
        failed = outcomes[order] == "Failed"
        totals[failed] += 1
        counts[failed].update({c for n in (2, 3) for c in combinations(pages, n)})
    want = {p: (n, n / totals[True], counts[False][p] / totals[False]) for p, n in counts[True].items() if n / totals[True] >= 0.2}

    found = paths.frequent_failure_paths(paths.journey_steps(events, current), longest=3, min_share=0.2).collect()
    assert len(found) == len(want) > 20
    for r in found:
        path = tuple(p for p in (r["page_1"], r["page_2"], r["page_3"]) if p is not None)
        assert (r["failed_journeys"], r["failed_share"], r["success_share"]) == want[path]
        assert r["lift"] == (want[path][1] / want[path][2] if want[path][2] else None)


def test_journeys_of_one_outcome_or_none(spark):
    steps = [("v", 1, 1, "Click", page, START + timedelta(minutes=i)) for i, page in enumerate(["menus", "tab"])]
    events = spark.createDataFrame(steps, EVENTS)
    for outcome, n in (("Failed", 1), ("Success", 0), (None, 0)):
        current = spark.createDataFrame([(1, outcome)], "order_id bigint, session_status string")
        found = paths.frequent_failure_paths(paths.journey_steps(events, current)).collect()
        assert [tuple(r) for r in found] == [("menus", "tab", None, None, None, 1, 1.0, None, None)] * n


def test_paths_of_a_long_journey_grow_without_comparing_its_steps(spark):
    pages = ["menus", "tab", "help", "cart"]
    rows = [("v", 1, 1, "Click", pages[i % 4], START + timedelta(minutes=i)) for i in range(2000)]
    events = spark.createDataFrame(rows, EVENTS)
    steps = paths.journey_steps(events, spark.createDataFrame([(1, "Failed")], "order_id bigint, session_status string"))
    assert dict(steps.dtypes)["place"] == "bigint"
    following = {r["id"]: r["following"] for r in paths.following_steps(steps.withColumn("id", F.col("place")), pages).collect()}
    places = sorted(following)
    assert [following[p] for p in places] == [
        [next((places[j] for j in range(i + 1, min(i + 5, 2000)) if j % 4 == page), None) for page in range(4)] for i in range(2000)]
    assert paths.frequent_failure_paths(steps).count() == sum(4 ** n for n in range(2, 6))
