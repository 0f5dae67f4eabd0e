"""Skew-safe and approximate operators against brute-force versions, and plan checks."""

import re
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tables import sf_dir
from tabletrail import jobs
from tabletrail.functions import clicks as clicks_functions
from tabletrail.operators import clicks, funnel, identities, model, stats
from tabletrail.operators.events import event_digest
from tabletrail.operators.ordered import fill_forward_then_back, global_position, position_within, previous_row
from tabletrail.plans import build
from tabletrail.sources import tables
from tabletrail.sources.tables import read_click_rules, read_web_events, spread_input


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(5)
    data = []
    for seq in range(600):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 20)}"
        if rnd.random() < 0.03:
            key = None
        ts = rnd.randint(0, 50)
        value = rnd.choice([None, None, rnd.randint(1, 9)])
        data.append((key, rnd.choice([1, 2]), ts, seq, value, rnd.choice(["a", "b", None])))
    return spark.createDataFrame(data, "k string, visit long, ts long, seq long, v long, page string")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_bucketed_fill_equals_window(spark, rows, width):
    got = fill_forward_then_back(rows, ["k", "visit"], "ts", "v", "f", width)
    w = Window.partitionBy("k", "visit").orderBy(F.col("ts"), F.col("v").asc_nulls_first())
    fwd = F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    want = rows.withColumn("f", F.when(F.col("k").isNotNull(), F.coalesce(fwd, first)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


@pytest.mark.parametrize("width", [1, 10])
def test_bucketed_position_and_previous_equal_window(spark, rows, width):
    got = position_within(rows, ["k"], "ts", "seq", "pos", width)
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = rows.withColumn("pos", F.when(F.col("k").isNotNull(), F.row_number().over(w)))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    prev = previous_row(rows, ["k"], "ts", "seq", ["page"], "p", width).select("seq", F.col("p.page").alias("pp"),
                                                                               F.col("p").isNull().alias("none"))
    ref = rows.withColumn("pp", F.lag("page").over(w)).withColumn("none", F.lag(F.lit(1)).over(w).isNull()) \
        .filter(F.col("k").isNotNull()).select("seq", "pp", "none")
    assert prev.filter(F.col("seq").isin([r.seq for r in ref.collect()])).exceptAll(ref).count() == 0


def test_global_position_is_a_total_order(spark, rows):
    got = global_position(rows, [F.col("ts").desc(), F.col("seq")], "rank", partitions=5)
    want = rows.withColumn("rank", F.row_number().over(Window.orderBy(F.col("ts").desc(), "seq")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_global_position_numbers_sampled_ranges_without_gaps(spark):
    many = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    got = global_position(many, [F.col("key")], "rank")
    row = got.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(row) == (1, 300_000, 300_000)


def test_approximations_within_their_bounds(spark):
    prepared = jobs.prepared_facts(spark, sf_dir("sf0.01"))
    exact = {r.step: r.visitors for r in funnel.funnel_reach(prepared).collect()}
    approx = {r.step: r.visitors_approx for r in funnel.approx_funnel_reach(prepared).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for s, n in exact.items() if abs(approx[s] - n) <= 0.05 * max(n, 1))
    assert close >= 0.95 * len(exact)
    q = stats.approx_engagement_quantiles(prepared).collect()
    values = {}
    for r in prepared.filter(F.col("css_label").isNotNull() & F.col("engagement_time_msec").isNotNull()).select(
            "css_label", "engagement_time_msec").collect():
        values.setdefault(r.css_label, []).append(r.engagement_time_msec)
    for r in q:
        data = sorted(values[r.css_label])
        assert r.n == len(data)
        for p, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in data if x < est)
            hi = sum(1 for x in data if x <= est)
            target = p * len(data)
            assert lo - 0.01 * len(data) - 1 <= target <= hi + 0.01 * len(data) + 1


def test_frequent_click_paths_are_found(spark):
    events = jobs.read_web_events(spark, sf_dir("sf0.01"))
    paths = clicks.click_paths(events)
    exact = {r.css_path: r["count"] for r in paths.groupBy("css_path").count().collect()}
    total = sum(exact.values())
    approx = {r.css_path: r.clicks_approx for r in clicks.approx_top_click_paths(paths, k=100, counters=50).collect()}
    assert len(approx) <= 100
    for p, n in exact.items():
        if n > 0.01 * total:
            assert p in approx
    for p, est in approx.items():
        assert exact[p] - total / 51 <= est <= exact[p]


def test_identity_clusters_equal_union_find(spark):
    events = jobs.read_web_events(spark, sf_dir("sf0.01"))
    orders = spark.read.parquet(sf_dir("sf0.01") + "/order_records.parquet")
    got = {r.user_pseudo_id: (r.identity, r.cluster_size) for r in
           identities.link_visitor_identities(events, orders, tempfile.mkdtemp()).collect()}
    edges = [(r.v, r.hub) for r in identities.visitor_hubs(events, orders).collect()]
    members = {}
    for v, h in edges:
        members.setdefault(h, set()).add(v)
    partners = {}
    for v, h in edges:
        partners.setdefault(v, set()).update(members[h] - {v})
    shared = {v for v, p in partners.items() if len(p) > identities.MAX_PARTNERS}
    parent = {v: v for v in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, vs in members.items():
        vs = sorted(v for v in vs if v not in shared)
        for a in vs[1:]:
            ra, rb = find(vs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in got:
        groups.setdefault(find(v), []).append(v)
    for vs in groups.values():
        ident = min(vs)
        for v in vs:
            assert got[v] == (ident, len(vs))


def test_classifier_beats_chance_on_held_out_orders(spark):
    scored = jobs.failed_session_classifier(spark, sf_dir("sf0.01"))
    cur = jobs.upsert_order_status(spark, sf_dir("sf0.01")).select(
        "order_id", F.when(F.col("session_status") == "Failed", 1.0)
        .when(F.col("session_status") == "Success", 0.0).alias("label"))
    test = scored.filter(F.col("split") == "test").join(cur, "order_id")
    assert scored.filter((F.col("p_failed") < 0) | (F.col("p_failed") > 1)).count() == 0
    assert model.roc_auc(test, "p_failed") >= 0.5


def test_build_plan_has_no_python_and_no_global_windows(spark, capsys):
    plan = jobs.build.build_event_facts(
        jobs.read_web_events(spark, sf_dir("sf0.001")), jobs.read_order_records(spark, sf_dir("sf0.001")),
        jobs.read_dining_sessions(spark, sf_dir("sf0.001")), jobs.read_click_rules(spark, sf_dir("sf0.001")))
    plan.explain(mode="formatted")
    text = capsys.readouterr().out
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_rule_counts_look_parameters_up_once_per_click(spark):
    rules = clicks_functions.load_click_rules(read_click_rules(spark, sf_dir()))
    counts = clicks.rule_hit_counts(read_web_events(spark, sf_dir()), rules, read_click_rules(spark, sf_dir()))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_position") < 50  # not once for each rule


def test_rows_of_few_splits_are_dealt_out_by_size(spark):
    rows = spark.range(0, 400_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        assert spread_input(rows).rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_shuffles_get_more_partitions_with_larger_tables(spark, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:
        read_web_events(spark, sf_dir())
        assert spark.conf.get(setting) == before
        monkeypatch.setattr(tables, "SHUFFLE_FILE_BYTES", 1_000)
        read_web_events(spark, sf_dir())
        assert int(spark.conf.get(setting)) > 2 * int(before)
    finally:
        spark.conf.set(setting, before)


def test_event_digest_tells_value_slots_apart(spark):
    schema = "export_id string, params array<struct<key: string, float_value: double, double_value: double>>"
    events = spark.createDataFrame([("a", [("k", 1.0, None)]), ("b", [("k", 1.0, None)]), ("a", [("k", None, 1.0)]), ("a", None)], schema)
    assert events.select(event_digest(events)).distinct().count() == 3


def test_visits_are_summed_without_moving_parameter_lists(spark):
    plan = jobs.visit_summary(spark, sf_dir())._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("event_params" in line for line in grouped)


def test_classifier_reads_saved_features(spark):
    journeys = spark.range(200).select(F.col("id").alias("order_id"), F.when(F.col("id") % 3 == 0, "Failed").otherwise("Success").alias("session_status"),
                                       *[(F.col("id") % n).alias(c) for n, c in enumerate(model.FEATURES[:4], 2)])
    scored = model.failed_session_classifier(journeys, jobs.prepared_facts(spark, sf_dir("sf0.001")))
    assert scored.count() == 200
    assert all("order-features" in path for path in scored.inputFiles()) and scored.inputFiles()


def test_jobs_over_saved_facts_size_their_shuffles(spark, monkeypatch):
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:
        jobs.prepared_facts(spark, sf_dir())
        monkeypatch.setattr(tables, "SHUFFLE_FILE_BYTES", 1_000)
        jobs.prepared_facts(spark, sf_dir())
        assert int(spark.conf.get(setting)) > 2 * int(before)
    finally:
        spark.conf.set(setting, before)


def test_the_jvm_can_compile_the_parameter_lookups(spark):
    events = spark.read.parquet(f"{sf_dir()}/web_events.parquet").withColumn("event_seq", F.lit(1))
    # The JVM interprets methods of 8,000 bytes and more.
    code = build.flat_columns(events)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.length())]
    assert sizes and max(sizes) < 8_000


def test_events_are_shuffled_once_to_get_orders_and_totals(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.attach_orders_and_labels(spark, sf_dir("sf0.001")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"hashpartitioning\([^)]*__salt", capsys.readouterr().out)) == 1
