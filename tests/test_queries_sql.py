"""Every job with a SQL statement returns the same rows as that statement (sf0.01 and odd tables)."""

import pytest

from tables import assert_same_rows, duck_for, sf_dir
from tabletrail import jobs
from tabletrail.operators import analysis_sql as A
from tabletrail.operators import source_sql as S

CASES = {
    "enrich_events": S.ENRICH_EVENTS_SQL,
    "select_audience": S.SELECT_AUDIENCE_SQL,
    "attach_orders_and_labels": S.BUILD_EVENT_FACTS_SQL,
    "stitch_login_ids": S.STITCH_LOGIN_IDS_SQL,
    "flag_login_visitors": S.FLAG_LOGIN_VISITORS_SQL,
    "fill_visit_order_ids": S.FILL_VISIT_ORDER_IDS_SQL,
    "extract_page_uri": S.EXTRACT_PAGE_URI_SQL,
    "filter_diner_hosts": S.FILTER_DINER_HOSTS_SQL,
    "keep_started_visitors": S.KEEP_STARTED_VISITORS_SQL,
    "order_session_outcomes": S.ORDER_SESSION_OUTCOMES_SQL,
    "order_engagement_totals": A.ORDER_ENGAGEMENT_TOTALS_SQL,
    "funnel_report": A.FUNNEL_REPORT_SQL,
    "funnel_attrition": A.FUNNEL_ATTRITION_SQL,
    "ordered_funnel": A.ORDERED_FUNNEL_SQL,
    "store_active_visitors": A.STORE_ACTIVE_VISITORS_SQL,
    "compare_exports": S.COMPARE_EXPORTS_SQL,
    "reconcile_payments": S.RECONCILE_PAYMENTS_SQL,
    "order_status_at_event": S.ORDER_STATUS_AT_EVENT_SQL,
    "last_step_per_visitor": A.LAST_STEP_PER_VISITOR_SQL,
    "engagement_by_label": A.ENGAGEMENT_BY_LABEL_SQL,
    "top_engagement_labels": A.TOP_ENGAGEMENT_LABELS_SQL,
    "scrolling_label_rank": A.SCROLLING_LABEL_RANK_SQL,
    "transition_engagement_gaps": A.TRANSITION_ENGAGEMENT_GAPS_SQL,
    "largest_transition_gap": A.LARGEST_TRANSITION_GAP_SQL,
    "transition_click_counts": A.TRANSITION_CLICK_COUNTS_SQL,
    "visitors_by_outcome": A.VISITORS_BY_OUTCOME_SQL,
    "recurring_customers": A.RECURRING_CUSTOMERS_SQL,
    "distinct_labels": A.DISTINCT_LABELS_SQL,
    "profile_fact_columns": A.PROFILE_FACT_COLUMNS_SQL,
    "failed_visit_exit_pages": A.FAILED_VISIT_EXIT_PAGES_SQL,
    "number_visitor_events": S.NUMBER_VISITOR_EVENTS_SQL,
    "page_transitions": A.PAGE_TRANSITIONS_SQL,
    "time_to_payment": A.TIME_TO_PAYMENT_SQL,
    "new_vs_returning_visitors": A.NEW_VS_RETURNING_VISITORS_SQL,
    "daily_store_funnel": A.DAILY_STORE_FUNNEL_SQL,
    "visit_summary": S.VISIT_SUMMARY_SQL,
    "order_journey": S.ORDER_JOURNEY_SQL,
    "upsert_order_status": S.UPSERT_ORDER_STATUS_SQL,
    "union_snapshots": S.UNION_SNAPSHOTS_SQL,
    "store_outcome_summary": S.STORE_OUTCOME_SUMMARY_SQL,
    "login_method_conversion": S.LOGIN_METHOD_CONVERSION_SQL,
    "weekly_customer_retention": S.WEEKLY_CUSTOMER_RETENTION_SQL,
    "orphan_order_events": S.ORPHAN_ORDER_EVENTS_SQL,
    "dedup_raw_events": S.DEDUP_RAW_EVENTS_SQL,
    "discover_param_keys": S.DISCOVER_PARAM_KEYS_SQL,
    "flatten_event_params": S.FLATTEN_EVENT_PARAMS_SQL,
    "drop_empty_columns": S.DROP_EMPTY_COLUMNS_SQL,
    "quarantine_bad_events": S.QUARANTINE_BAD_EVENTS_SQL,
    "late_event_report": S.LATE_EVENT_REPORT_SQL,
    "hourly_event_counts": S.HOURLY_EVENT_COUNTS_SQL,
    "label_click_history": S.LABEL_CLICK_HISTORY_SQL,
    "unmatched_click_paths": S.UNMATCHED_CLICK_PATHS_SQL,
    "rule_hit_counts": S.RULE_HIT_COUNTS_SQL,
    "menu_item_views": S.MENU_ITEM_VIEWS_SQL,
    "suggest_menu_items": S.SUGGEST_MENU_ITEMS_SQL,
    "order_status_history": S.ORDER_STATUS_HISTORY_SQL,
    "session_duration_by_outcome": S.SESSION_DURATION_BY_OUTCOME_SQL,
    "frequent_failure_paths": S.FREQUENT_FAILURE_PATHS_SQL,
    "refresh_dashboard": S.REFRESH_DASHBOARD_SQL,
    "audit_fact_build": S.AUDIT_FACT_BUILD_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return request.param, duck_for(sf_dir(request.param))


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, sf_dir(folder))
    assert_same_rows(df, con, CASES[name])
