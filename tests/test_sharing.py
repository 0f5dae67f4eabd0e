"""Facts for outside analysts. Keys, ids and page addresses are made up for the test."""

from datetime import datetime

import pytest

from tabletrail.operators import sharing

KEY = b"a made-up key for this test"
SCHEMA = """user_pseudo_id string, customer_id bigint, order_id bigint, event_time timestamp, event_name string, uri string, css_label string,
engagement_time_msec bigint, ga_session_number bigint, session_status string, party_size bigint, member_type string, store_id string, page_location string"""
REST = (5, 1, "Failed", 2, "guest", "S1", "https://order.example/?login=abc")


def facts(spark):
    at = datetime(2024, 1, 1)
    return spark.createDataFrame([
        ("7", 7, 7, at, "Click", "tab?code=abc#x", "btn_to_menu", *REST), ("7", 8, None, at, "Click", "#code", "callback", *REST),
        (None, None, 7, at, "Click", None, "div > https://order.example/?login=abc", *REST), ("", 7, 7, at, "Click", "menus", None, *REST)], SCHEMA)


def test_ids_become_pseudonyms_and_addresses_go(spark):
    shared = sharing.anonymous_facts(facts(spark), ["btn_to_menu", None], KEY)
    a, b, c, d = shared.collect()
    assert a["visitor"] == b["visitor"] != d["visitor"] and c["visitor"] is None and d["visitor"] is not None
    assert a["customer"] == d["customer"] != b["customer"] and a["order_ref"] == c["order_ref"] and b["order_ref"] is None
    assert len({a["visitor"], a["customer"], a["order_ref"]}) == 3
    assert [r["page"] for r in (a, b, c, d)] == ["tab", "", None, "menus"]
    assert [r["label"] for r in (a, b, c, d)] == ["btn_to_menu", "callback", None, None]
    assert not {"page_location", "css_label", "uri", "user_pseudo_id"} & set(shared.columns)


def test_pseudonyms_depend_on_the_key_alone(spark):
    first, again, other = (sharing.anonymous_facts(facts(spark), [], k).collect() for k in (KEY, KEY, KEY + b"2"))
    assert first == again
    assert not {r["visitor"] for r in first if r["visitor"]} & {r["visitor"] for r in other}
    with pytest.raises(ValueError):
        sharing.anonymous_facts(facts(spark), [], b"short")


def test_the_key_is_not_in_the_plan(spark):
    plan = sharing.anonymous_facts(facts(spark), [], KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()
