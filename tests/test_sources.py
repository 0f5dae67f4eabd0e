"""Readers and writers: made-up landed files, round trips and restartable ingestion."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tabletrail.functions.clicks import load_click_rules
from tabletrail.operators.facts import order_session_outcomes
from tabletrail.plans import build
from tabletrail.sources import column_json, files
from tabletrail.sources.files import land_files_report


def _param(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i, "float_value": None, "double_value": None}}


def _export(columns, rows):
    return json.dumps({"columns": columns, "data": rows})


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    cols = ["event_timestamp", "event_name", "event_params", "user_pseudo_id", "user_id", "device"]
    params = [_param("page_location", s="https://sg.example.com/menus"), _param("ga_session_id", i="17"),
              _param("engagement_time_msec", i=3)]
    # Made-up exports: integers quoted by one exporter, columns reordered by another.
    files = {
        "landing/ga/events_20240101_00.json": _export(cols, [
            ["1704067200000001", "page_view", params, "1.2", None, {"category": "mobile"}],
            [1704067200000002, "Click", params, "1.2", "u1", {"category": "mobile"}]]),
        "landing/ga/events_20240102_00.json": _export(list(reversed(cols)), [
            [{"category": "tablet"}, None, "3.4", params, "session_start", 1704153600000000]]),
        "landing/ga/events_20240103_00.json": "{}",
        "landing/ga/notes.txt": "not data\n",
        "landing/ga/broken.json": "{not json",
        "landing/ga/nested/events_20240104_00.json": _export(cols, [
            [1704240000000000, "scroll", [], "5.6", None, {"category": "mobile"}]]),
        "landing/query_order/query_order_status_24-02-11_p00_0.csv":
            "orderId,customerId,storeId,Status,login,memberType,orderedAt\n5,60.0,S00001,PAID,guest,Diner,2024-02-07 06:26:03.677302\n",
        "landing/query_order/query_order_status_24-02-12_p00_0.csv":
            "storeId,orderId,Status,customerId,login,memberType,orderedAt\nS00002,6,PENDING,,sns,Member,2024-02-08 01:00:00\n",
        "landing/session_user/session_user_count_query_24-02-12_p00_0.csv":
            "unique_customerId_count,sessionStatus,orderId\n2.0,Success,5\n",
    }
    rows = [(p, b) for p, b in files.items()]
    inbox = spark.createDataFrame(rows, "path string, body string").withColumn("landed_at", F.current_timestamp())
    land_files_report(inbox, root, root + "-report")
    return root, inbox


def test_landing_never_overwrites(spark, landing):
    root, inbox = landing
    again = land_files_report(inbox, root, root + "-report2").collect()
    assert not any(r.written for r in again)


def test_a_file_appears_whole_or_not_at_all(tmp_path):
    assert files.write_if_absent(str(tmp_path), "a/b.json", b"one") and not files.write_if_absent(str(tmp_path), "a/b.json", b"two")
    assert (tmp_path / "a" / "b.json").read_bytes() == b"one" and len(list((tmp_path / "a").iterdir())) == 1
