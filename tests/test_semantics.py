"""Hand-built cases for the behaviours that are easy to get wrong."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tabletrail.functions.clicks import ClickRule
from tabletrail.functions.labels import millis_to_seconds, short_label
from tabletrail.functions.pages import page_uri, payment_uri
from tabletrail.functions.params import param_int, param_text
from tabletrail.functions.stats import t_quantile_975, two_sided_p
from tabletrail.operators import funnel, identity, stats
from tabletrail.operators.facts import attach_orders_and_labels, order_session_outcomes
from tabletrail.plans import build, prepare
from tabletrail.schemas import EVENT_PARAMS, FACT_SCHEMA

PARAMS_SCHEMA = "event_params " + EVENT_PARAMS.simpleString()


def entry(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def test_last_repeated_key_wins_and_digit_text_is_read(spark):
    df = spark.createDataFrame([([entry("k", i=1), entry("k", i=2), entry("n", s="42"), entry("m", s="4.5")],)],
                               PARAMS_SCHEMA)
    row = df.select(param_int("k").alias("k"), param_int("n").alias("n"), param_int("m").alias("m"),
                    param_text("absent").alias("a")).first()
    assert (row.k, row.n, row.m, row.a) == (2, 42, None, None)


def test_login_fill_uses_greatest_login_of_visitor(spark):
    rows = [("v", 1, "b"), ("v", 2, "a"), ("v", 3, None), ("w", 1, None), (None, 1, "c")]
    df = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp long, user_id string") \
        .withColumn("page_location", F.lit("x"))
    got = {(r.user_pseudo_id, r.event_timestamp): r.login_id for r in identity.stitch_login_ids(df).collect()}
    assert got == {("v", 1): "b", ("v", 2): "a", ("v", 3): "b", ("w", 1): None, (None, 1): None}


def test_login_flag_is_true_or_null(spark):
    rows = [("v", "https://admin.example.com/auth/callback"), ("v", "https://sg.example.com/menus"),
            ("w", "https://sg.example.com/menus")]
    df = spark.createDataFrame(rows, "user_pseudo_id string, page_location string") \
        .withColumn("user_id", F.lit(None).cast("string")).withColumn("event_timestamp", F.lit(1))
    got = {(r.user_pseudo_id, r.page_location): r.visit_login_page for r in identity.flag_login_visitors(df).collect()}
    assert set(got.values()) <= {True, None}
    assert got[("v", "https://sg.example.com/menus")] is True
    assert got[("w", "https://sg.example.com/menus")] is None


@pytest.mark.parametrize("width", [1, 2, 1000])
def test_order_fill_forward_then_back(spark, width):
    rows = [("v", 1, 1, None), ("v", 1, 2, 7), ("v", 1, 3, None), ("v", 1, 4, 9), ("v", 1, 5, None),
            ("v", None, 6, 7)]
    df = spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, event_timestamp long, "
                                     "myCurrentOrderId long")
    out = identity.fill_visit_order_ids(df, bucket_micros=width)
    got = {r.event_timestamp: r.filled_order_id for r in out.collect()}
    assert got == {1: 7, 2: 7, 3: 7, 4: 9, 5: 9, 6: None}


def test_page_names_and_payment_pages(spark):
    urls = ["https://sg.example.com/auth/callback?token=1", "https://order.example.com/payments/receipt?id=1",
            "https://order.example.com/menus?lang=ko", "no-marker", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.uri for r in df.select(page_uri("u").alias("uri")).collect()]
    assert got == ["callback_from_sns", "payments/receipt", "menus?lang=ko", "no-marker", None]
    pages = spark.createDataFrame([("?x=1",), ("payments/receipt",), ("customer-receipt",), (None,)], "p string")
    assert [r.p for r in pages.select(payment_uri("p").alias("p")).collect()] == \
        ["payment/approval", "payment/approval", "customer-receipt", None]


def test_short_label_and_seconds(spark):
    df = spark.createDataFrame([("diner-menus-btn_to_tab", 40245), ("diner-x", 2215)], "l string, ms long")
    rows = df.select(short_label("l").alias("s"), millis_to_seconds("ms").alias("sec")).collect()
    assert [(r.s, r.sec) for r in rows] == [("to_tab", 40.24), (None, 2.22)]


def _fact_inputs(spark):
    # Made-up audience rows, orders and sessions for the attach stage.
    audience = spark.createDataFrame([
        Row(event_seq=1, event_time=None, event_name="page_view", user_pseudo_id="v", page_location="p",
            page_referrer=None, engagement_time_msec=10, filled_order_id=5, ga_session_number=1, uri="menus",
            Click_5=None, Click_4=None, Click_3=None, Click_2=None, Click_1=None),
        Row(event_seq=2, event_time=None, event_name="Click", user_pseudo_id="v", page_location="p",
            page_referrer=None, engagement_time_msec=None, filled_order_id=None, ga_session_number=1, uri="menus",
            Click_5="div.react-modal-sheet-header", Click_4=None, Click_3=None, Click_2=None, Click_1=None),
    ], "event_seq long, event_time timestamp, event_name string, user_pseudo_id string, page_location string, "
       "page_referrer string, engagement_time_msec long, filled_order_id long, ga_session_number long, uri string, "
       "Click_5 string, Click_4 string, Click_3 string, Click_2 string, Click_1 string")
    orders = spark.createDataFrame([(5, 50, "S1", "PAID", "guest", "Diner", None)] * 2,
                                   "order_id long, customer_id long, store_id string, order_status string, "
                                   "login_status string, member_type string, ordered_at timestamp")
    sessions = spark.createDataFrame([(5, "Success", 2)], "order_id long, session_status string, party_size long")
    return audience, orders, sessions


def test_duplicate_orders_fan_out_and_totals(spark):
    audience, orders, sessions = _fact_inputs(spark)
    rules = [ClickRule(1, "starts", "menus", None, None, None, "menus-all")]
    facts = attach_orders_and_labels(audience, order_session_outcomes(orders, sessions), rules).collect()
    views = [f for f in facts if f.event_seq == 1]
    assert len(views) == 2 and all(f.engagement_msec_total == 20 for f in views)
    click = [f for f in facts if f.event_seq == 2]
    assert len(click) == 1 and click[0].order_id is None and click[0].engagement_msec_total is None
    assert click[0].css_path == "menus||div.react-modal-sheet-header" and click[0].css_label == "menus-all"


def test_first_matching_rule_wins_and_unmatched_paths_pass_through(spark):
    audience, orders, sessions = _fact_inputs(spark)
    rules = [ClickRule(1, "starts", "tab", None, None, None, "tab-all"),
             ClickRule(2, "contains", "menus", "path", "contains", "sheet-header", "drag"),
             ClickRule(3, "starts", "menus", None, None, None, "menus-all")]
    click = [f for f in attach_orders_and_labels(audience, order_session_outcomes(orders, sessions), rules).collect()
             if f.event_seq == 2][0]
    assert click.css_label == "drag"
    none_match = [ClickRule(1, "starts", "tab", None, None, None, "tab-all")]
    click = [f for f in attach_orders_and_labels(audience, order_session_outcomes(orders, sessions),
                                                 none_match).collect() if f.event_seq == 2][0]
    assert click.css_label == click.css_path


def _facts(spark, rows):
    cols = [f.name for f in FACT_SCHEMA.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_started_gate_applies_after_member_filter(spark):
    facts = _facts(spark, [
        {"event_seq": 1, "event_name": "session_start", "user_pseudo_id": "v", "uri": "menus", "member_type": None},
        {"event_seq": 2, "event_name": "Click", "user_pseudo_id": "v", "uri": "menus", "member_type": "Diner"},
        {"event_seq": 3, "event_name": "session_start", "user_pseudo_id": "w", "uri": "menus", "member_type": "Diner"},
    ])
    kept = prepare.prepare_analysis_events(facts).collect()
    assert [r.user_pseudo_id for r in kept] == ["w"]


def test_zero_step_and_fixed_outcomes(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    facts = _facts(spark, [
        {"event_seq": 1, "event_time": t0, "event_name": "session_start", "user_pseudo_id": "v", "uri": "stores/1",
         "member_type": "Diner"},
        {"event_seq": 2, "event_time": t0 + dt.timedelta(seconds=1), "event_name": "page_view", "user_pseudo_id": "v",
         "uri": "payment/approval", "member_type": "Diner", "session_status": "Success"},
    ])
    rows = {(r.kind, r.step): r.visitors for r in funnel.funnel_report(facts).collect()}
    assert rows[("step", "stores/1")] == 0
    assert rows[("step", "session_start")] == 1
    assert rows[("outcome", "success")] == 1 and rows[("outcome", "failed")] == 0


def test_t_test_known_values(spark):
    sample = spark.createDataFrame([("Failed", float(x)) for x in range(1, 6)] +
                                   [("Success", float(x)) for x in range(2, 7)],
                                   "cohort string, engagement_time_msec double")
    row = stats.two_sample_ttest(sample).first()
    assert row.t == pytest.approx(-1.0) and row.df == 8
    assert row.p_value == pytest.approx(0.3466, abs=1e-4) and row.reject is False


def test_p_values_and_quantiles(spark):
    values = spark.createDataFrame([(1.0, 1.0), (2.228139, 10.0), (0.0, 4.0), (1.0, 0.5), (1.0, None)], "t double, df double")
    rows = values.select(two_sided_p(F.col("t"), F.col("df")), t_quantile_975(F.col("df"))).collect()
    assert [r[0] for r in rows[:3]] == pytest.approx([0.5, 0.05, 1.0], abs=1e-6)
    assert [r[1] for r in rows[:3]] == pytest.approx([12.706205, 2.228139, 2.776445], abs=1e-6)
    assert rows[3][1] is None and rows[4][1] is None


def test_t_test_samples_every_fact_of_a_click(spark):
    row = {"event_seq": 1, "css_label": "diner-menus-btn_to_tab", "engagement_time_msec": 5, "session_status": "Failed"}
    facts = _facts(spark, [row, row, dict(row, event_seq=2), dict(row, session_status="Success")])
    assert stats.transition_ttest(facts).first().n_failed == 3
    assert stats.transition_ttest(facts, n=2).first().n_failed == 2


def test_degenerate_t_test_is_null(spark):
    empty = spark.createDataFrame([("Failed", 1.0), ("Failed", 2.0)], "cohort string, engagement_time_msec double")
    row = stats.two_sample_ttest(empty).first()
    assert row.t is None and row.p_value is None and row.reject is None
    flat = spark.createDataFrame([("Failed", 3.0), ("Success", 3.0), ("Failed", 3.0)],
                                 "cohort string, engagement_time_msec double")
    assert stats.two_sample_ttest(flat).first().t is None


def test_engaged_visitors_exclude_store_clicks_and_keep_mobile_only(spark):
    import datetime as dt
    base = dict(event_seq=0, export_id="e", event_timestamp=1, event_time=dt.datetime(2024, 1, 1), user_id=None,
                login_id=None, visit_login_page=None, page_referrer=None, ga_session_id=1, ga_session_number=1,
                engagement_time_msec=None, myCurrentOrderId=None, Click_5=None, Click_4=None, Click_3=None,
                Click_2=None, Click_1=None, page_location="https://sg.example.com/x")
    rows = [dict(base, event_seq=1, user_pseudo_id="a", event_name="Click", uri="stores/7", filled_order_id=3,
                 device_category="mobile"),
            dict(base, event_seq=2, user_pseudo_id="b", event_name="Click", uri="menus", filled_order_id=3,
                 device_category="desktop"),
            dict(base, event_seq=3, user_pseudo_id="b", event_name="page_view", uri="menus", filled_order_id=None,
                 device_category="mobile")]
    cols = list(build.ENRICHED_COLUMNS)
    types = {"event_seq": "long", "event_timestamp": "long", "event_time": "timestamp", "visit_login_page": "boolean",
             "ga_session_id": "long", "ga_session_number": "long", "engagement_time_msec": "long",
             "myCurrentOrderId": "long", "filled_order_id": "long"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    kept = build.select_audience(df).collect()
    assert [(r.user_pseudo_id, r.event_seq) for r in kept] == [("b", 3)]


def test_sampling_is_seeded_and_bounded(spark):
    facts = _facts(spark, [{"event_seq": i, "css_label": "diner-menus-btn_to_tab", "engagement_time_msec": i,
                            "session_status": "Failed" if i % 3 else "Success"} for i in range(60)])
    a = stats.sample_cohorts(facts, n=10, seed=3).collect()
    b = stats.sample_cohorts(facts, n=10, seed=3).collect()
    assert sorted(a) == sorted(b)
    counts = {}
    for r in a:
        counts[r.cohort] = counts.get(r.cohort, 0) + 1
    assert counts == {"Failed": 10, "Success": 10}
    assert not math.isnan(sum(r.engagement_time_msec for r in a))
