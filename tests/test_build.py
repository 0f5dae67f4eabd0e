"""The fact build and preparation against their SQL statements, on the sf0.01 tables."""

import pytest

from tables import assert_same_rows, duck_for, sf_dir
from tabletrail import jobs
from tabletrail.plans.build_sql import EVENT_FACTS_SQL, PREPARED_FACTS_SQL


@pytest.fixture(scope="module")
def con():
    return duck_for(sf_dir("sf0.01"))


def test_event_facts_match_sql(spark, con):
    facts = jobs.build_event_facts(spark, sf_dir("sf0.01"))
    assert_same_rows(facts, con, EVENT_FACTS_SQL)


def test_prepared_facts_match_sql(spark, con):
    prepared = jobs.prepare_analysis_events(spark, sf_dir("sf0.01"))
    assert_same_rows(prepared, con, PREPARED_FACTS_SQL)


def test_event_facts_on_odd_tables(spark):
    odd = duck_for(sf_dir("odd"))
    facts = jobs.build_event_facts(spark, sf_dir("odd"))
    assert_same_rows(facts, odd, EVENT_FACTS_SQL)
