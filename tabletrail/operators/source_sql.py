"""SQL statements of the operators over raw events, dumps and click rules, as test oracles.

Each constant is one DuckDB query over views named after the tables (``web_events``,
``order_records``, ``dining_sessions``, ``click_rules``).
"""

from __future__ import annotations

from tabletrail.plans.build_sql import (EVENT_FACTS_CTES, FLAT_EVENTS_CTES, PREPARED_FACTS_CTES, RULE_HOLDS_SQL,
                                        URI_SQL, int_param_sql, text_param_sql)
from tabletrail.schemas import DECLARED_PARAM_KEYS

_DINER = "regexp_matches(page_location, 'sg.example|order.example')"

# --- identity and selection ------------------------------------------------------------

STITCH_LOGIN_IDS_SQL = """
SELECT e.export_id, e.event_timestamp, e.user_pseudo_id, e.user_id,
       coalesce(e.user_id, m.max_login) AS login_id
FROM web_events e JOIN (SELECT user_pseudo_id, max(user_id) AS max_login FROM web_events
                        WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id) m
  ON e.user_pseudo_id = m.user_pseudo_id"""

FLAG_LOGIN_VISITORS_SQL = "WITH" + FLAT_EVENTS_CTES + """,
flags AS (SELECT user_pseudo_id AS v, CASE WHEN bool_or(contains(page_location, 'callback')) THEN true END AS f
          FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id)
SELECT export_id, event_timestamp, user_pseudo_id, flags.f AS visit_login_page
FROM flat JOIN flags ON flat.user_pseudo_id = flags.v"""

FILL_VISIT_ORDER_IDS_SQL = "WITH" + EVENT_FACTS_CTES + """
SELECT export_id, event_timestamp, user_pseudo_id, ga_session_id, myCurrentOrderId AS order_id, filled_order_id
FROM enriched WHERE user_pseudo_id IS NOT NULL"""

EXTRACT_PAGE_URI_SQL = "WITH" + FLAT_EVENTS_CTES + f"""
SELECT page_location, {URI_SQL.format(u='page_location')} AS uri, count(*)::BIGINT AS events
FROM flat WHERE page_location IS NOT NULL GROUP BY page_location"""

FILTER_DINER_HOSTS_SQL = "WITH" + FLAT_EVENTS_CTES + f"""
SELECT export_id, event_timestamp, event_name, user_pseudo_id, page_location FROM flat WHERE {_DINER}"""

KEEP_STARTED_VISITORS_SQL = """
SELECT export_id, event_timestamp, event_name, user_pseudo_id FROM web_events
WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM web_events WHERE event_name = 'session_start')"""

ENRICH_EVENTS_SQL = "WITH" + EVENT_FACTS_CTES + """
SELECT export_id, event_time, event_name, user_pseudo_id, login_id, visit_login_page, page_location, page_referrer,
       uri, ga_session_id, ga_session_number, engagement_time_msec, myCurrentOrderId, filled_order_id,
       device_category, Click_5, Click_4, Click_3, Click_2, Click_1
FROM enriched"""

SELECT_AUDIENCE_SQL = "WITH" + EVENT_FACTS_CTES + """
SELECT export_id, event_timestamp, event_name, user_pseudo_id, user_id, page_location FROM audience"""

ORDER_SESSION_OUTCOMES_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.login_status, o.member_type, o.store_id,
       s.session_status, s.party_size
FROM order_records o LEFT JOIN dining_sessions s ON o.order_id = s.order_id"""

BUILD_EVENT_FACTS_SQL = "WITH" + EVENT_FACTS_CTES + "\nSELECT * FROM facts"

PREPARE_ANALYSIS_EVENTS_SQL = "WITH" + PREPARED_FACTS_CTES + "\nSELECT * FROM prepared"

# --- orders ----------------------------------------------------------------------------

_CURRENT_ORDERS_CTES = """
latest_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC,
                 customer_id DESC NULLS LAST, store_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 login_status DESC NULLS LAST, member_type DESC NULLS LAST, ordered_at DESC NULLS LAST) AS rn
                 FROM order_records WHERE order_id IS NOT NULL) WHERE rn = 1
),
latest_sessions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC,
                 session_status DESC NULLS LAST, party_size DESC NULLS LAST) AS rn
                 FROM dining_sessions WHERE order_id IS NOT NULL) WHERE rn = 1
),
current_orders AS (
  SELECT coalesce(o.order_id, s.order_id) AS order_id, o.customer_id, o.store_id,
         upper(trim(o.order_status)) AS order_status, o.login_status, o.member_type, o.ordered_at,
         s.session_status, s.party_size, o.snapshot_date AS order_snapshot, s.snapshot_date AS session_snapshot
  FROM latest_orders o FULL JOIN latest_sessions s ON o.order_id = s.order_id
)"""

UPSERT_ORDER_STATUS_SQL = "WITH" + _CURRENT_ORDERS_CTES + "\nSELECT * FROM current_orders"

UNION_SNAPSHOTS_SQL = """
SELECT 'order' AS source, order_id, snapshot_date, customer_id, store_id, order_status, login_status, member_type,
       ordered_at, NULL::VARCHAR AS session_status, NULL::BIGINT AS party_size FROM order_records
UNION ALL
SELECT 'session', order_id, snapshot_date, NULL, NULL, NULL, NULL, NULL, NULL, session_status, party_size
FROM dining_sessions"""

STORE_OUTCOME_SUMMARY_SQL = "WITH" + _CURRENT_ORDERS_CTES + """,
per AS (
  SELECT store_id, count(*)::BIGINT AS orders, count(*) FILTER (WHERE session_status = 'Success')::BIGINT AS success,
         count(*) FILTER (WHERE session_status = 'Failed')::BIGINT AS failed, avg(party_size) AS mean_party
  FROM current_orders WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_id, orders, success, failed,
       CASE WHEN success + failed > 0 THEN success / (success + failed) END AS success_rate, mean_party
FROM per"""

LOGIN_METHOD_CONVERSION_SQL = "WITH" + _CURRENT_ORDERS_CTES + """,
per AS (
  SELECT login_status, member_type, count(*)::BIGINT AS orders,
         count(*) FILTER (WHERE session_status = 'Success')::BIGINT AS success,
         count(*) FILTER (WHERE session_status = 'Failed')::BIGINT AS failed
  FROM current_orders GROUP BY login_status, member_type
)
SELECT login_status, member_type, orders, success, failed,
       CASE WHEN success + failed > 0 THEN success / (success + failed) END AS success_rate
FROM per"""

WEEKLY_CUSTOMER_RETENTION_SQL = """
WITH one_per_order AS (
  SELECT * FROM (SELECT order_id, customer_id, ordered_at,
                 row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date DESC, customer_id DESC,
                                    ordered_at DESC NULLS LAST) AS rn
                 FROM order_records WHERE customer_id IS NOT NULL) WHERE rn = 1
),
weeks AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', ordered_at) AS DATE) AS week
          FROM one_per_order WHERE ordered_at IS NOT NULL),
cohorts AS (SELECT customer_id, week, min(week) OVER (PARTITION BY customer_id) AS cohort_week FROM weeks),
counts AS (SELECT cohort_week, (datediff('day', cohort_week, week) // 7)::INT AS weeks_after,
                  count(*)::BIGINT AS customers FROM cohorts GROUP BY 1, 2)
SELECT a.cohort_week, a.weeks_after, a.customers, b.customers AS cohort_size
FROM counts a LEFT JOIN counts b ON a.cohort_week = b.cohort_week AND b.weeks_after = 0"""

ORPHAN_ORDER_EVENTS_SQL = f"""
WITH ev AS (SELECT {int_param_sql('myCurrentOrderId')}, user_pseudo_id FROM web_events)
SELECT "myCurrentOrderId" AS order_id, count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS visitors
FROM ev WHERE "myCurrentOrderId" IS NOT NULL
  AND "myCurrentOrderId" NOT IN (SELECT order_id FROM order_records WHERE order_id IS NOT NULL)
GROUP BY 1"""

# --- raw events ------------------------------------------------------------------------

_EVENT_IDENTITY = ("event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_id, device, geo, "
                   "event_bundle_sequence_id")

DEDUP_RAW_EVENTS_SQL = f"""
SELECT event_timestamp, event_name, user_pseudo_id, event_bundle_sequence_id, min(export_id) AS export_id,
       count(*)::BIGINT AS copies
FROM web_events GROUP BY {_EVENT_IDENTITY}"""

_ENTRY_CTES = """
numbered AS (SELECT (row_number() OVER ()) AS rid, event_params FROM web_events),
subscripts AS (SELECT rid, generate_subscripts(event_params, 1) AS i, event_params FROM numbered),
entries AS (SELECT rid, i, event_params[i] AS p FROM subscripts)"""

DISCOVER_PARAM_KEYS_SQL = "WITH" + _ENTRY_CTES + """,
slots AS (
  SELECT rid, p.key AS key, 'string_value' AS slot FROM entries WHERE p.value.string_value IS NOT NULL
  UNION ALL SELECT rid, p.key, 'int_value' FROM entries WHERE p.value.int_value IS NOT NULL
  UNION ALL SELECT rid, p.key, 'float_value' FROM entries WHERE p.value.float_value IS NOT NULL
  UNION ALL SELECT rid, p.key, 'double_value' FROM entries WHERE p.value.double_value IS NOT NULL
)
SELECT key, slot, count(DISTINCT rid)::BIGINT AS events, count(*)::BIGINT AS entries FROM slots GROUP BY key, slot"""

FLATTEN_EVENT_PARAMS_SQL = "WITH" + FLAT_EVENTS_CTES + """
SELECT export_id, event_timestamp, event_time, user_pseudo_id, page_location, page_referrer, ga_session_id,
       ga_session_number, engagement_time_msec, myCurrentOrderId, Click_5, Click_4, Click_3, Click_2, Click_1
FROM flat"""

_DECLARED_LIST = ", ".join(f"'{k}'" for k in DECLARED_PARAM_KEYS)

DROP_EMPTY_COLUMNS_SQL = f"""
WITH keys AS (SELECT DISTINCT unnest(list_transform(event_params, lambda x: x.key)) AS key FROM web_events),
columns AS (SELECT key, slot FROM keys, (VALUES ('string_value'), ('int_value'), ('float_value'), ('double_value')) AS s(slot)
            WHERE key IS NOT NULL),
batch AS (SELECT (row_number() OVER ()) AS rid, event_params FROM web_events
          WHERE export_id = (SELECT min(export_id) FROM web_events)),
subscripts AS (SELECT rid, generate_subscripts(event_params, 1) AS i, event_params FROM batch),
entries AS (SELECT rid, i, event_params[i] AS p FROM subscripts),
last_entries AS (SELECT * FROM (SELECT rid, p, row_number() OVER (PARTITION BY rid, p.key ORDER BY i DESC) AS rn
                                FROM entries) WHERE rn = 1),
held AS (
  SELECT p.key AS key, 'string_value' AS slot, count(*) FILTER (WHERE p.value.string_value IS NOT NULL) AS n FROM last_entries GROUP BY 1
  UNION ALL SELECT p.key, 'int_value', count(*) FILTER (WHERE p.value.int_value IS NOT NULL) FROM last_entries GROUP BY 1
  UNION ALL SELECT p.key, 'float_value', count(*) FILTER (WHERE p.value.float_value IS NOT NULL) FROM last_entries GROUP BY 1
  UNION ALL SELECT p.key, 'double_value', count(*) FILTER (WHERE p.value.double_value IS NOT NULL) FROM last_entries GROUP BY 1
)
SELECT c.key || '.' || c.slot AS "column", coalesce(h.n, 0)::BIGINT AS non_null,
       (coalesce(h.n, 0) = 0 AND c.key NOT IN ({_DECLARED_LIST})) AS dropped
FROM columns c LEFT JOIN held h ON c.key = h.key AND c.slot = h.slot"""

QUARANTINE_BAD_EVENTS_SQL = f"""
WITH p AS (SELECT *, {text_param_sql('page_location')}, {int_param_sql('ga_session_id')} FROM web_events)
SELECT export_id, event_timestamp, user_pseudo_id,
       CASE WHEN user_pseudo_id IS NULL THEN 'null_visitor'
            WHEN page_location IS NULL THEN 'no_location'
            WHEN ga_session_id IS NULL THEN 'no_visit'
            WHEN event_timestamp IS NULL OR event_timestamp < 946684800000000 OR event_timestamp > 4102444800000000
              THEN 'bad_time' END AS reason
FROM p"""

LATE_EVENT_REPORT_SQL = r"""
WITH d AS (SELECT export_id, try_strptime(event_date, '%Y%m%d')::DATE AS event_day,
                  try_strptime(regexp_extract(export_id, '(\d{8})', 1), '%Y%m%d')::DATE AS export_day FROM web_events)
SELECT export_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE event_day < export_day)::BIGINT AS late_rows,
       coalesce(max(CASE WHEN event_day < export_day THEN datediff('day', event_day, export_day) END), 0)::INT AS max_days_late
FROM d GROUP BY export_id"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour, event_name, count(*)::BIGINT AS events,
       count(DISTINCT user_pseudo_id)::BIGINT AS visitors
FROM web_events GROUP BY 1, 2"""

NUMBER_VISITOR_EVENTS_SQL = """
WITH ev AS (SELECT *, (row_number() OVER ()) - 1 AS event_seq FROM web_events)
SELECT user_pseudo_id, event_timestamp, event_name, export_id,
       row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, event_seq)::BIGINT AS position
FROM ev WHERE user_pseudo_id IS NOT NULL"""

_VISITS_CTES = f"""
distinct_events AS (SELECT DISTINCT {_EVENT_IDENTITY} FROM web_events),
visit_rows AS (
  SELECT user_pseudo_id, event_timestamp, event_name, {int_param_sql('ga_session_id')},
         {int_param_sql('engagement_time_msec')}, {int_param_sql('myCurrentOrderId')}
  FROM distinct_events
),
visits AS (
  SELECT user_pseudo_id, ga_session_id, make_timestamp(min(event_timestamp)) AS started_at,
         make_timestamp(max(event_timestamp)) AS ended_at, count(*)::BIGINT AS events,
         count(*) FILTER (WHERE event_name = 'Click')::BIGINT AS clicks,
         coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec, min(myCurrentOrderId) AS order_id,
         coalesce(bool_or(event_name = 'session_start'), false) AS has_session_start
  FROM visit_rows WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ga_session_id
)"""

VISIT_SUMMARY_SQL = "WITH" + _VISITS_CTES + "\nSELECT * FROM visits"

ORDER_JOURNEY_SQL = "WITH" + _VISITS_CTES + "," + _CURRENT_ORDERS_CTES + """,
per AS (
  SELECT order_id, count(DISTINCT user_pseudo_id)::BIGINT AS visitors, count(*)::BIGINT AS visits,
         sum(events)::BIGINT AS events, sum(engagement_msec)::BIGINT AS engagement_msec, min(started_at) AS first_seen
  FROM visits WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(p.order_id, c.order_id) AS order_id, coalesce(p.visitors, 0)::BIGINT AS visitors,
       coalesce(p.visits, 0)::BIGINT AS visits, coalesce(p.events, 0)::BIGINT AS events,
       coalesce(p.engagement_msec, 0)::BIGINT AS engagement_msec, p.first_seen, c.store_id, c.order_status,
       c.session_status, c.party_size
FROM per p FULL JOIN current_orders c ON p.order_id = c.order_id"""

# --- clicks ----------------------------------------------------------------------------

_CLICK_HISTORY_CTES = FLAT_EVENTS_CTES + f""",
click_events AS (
  SELECT event_seq, export_id, event_timestamp, user_pseudo_id, {URI_SQL.format(u='page_location')} AS uri,
         concat_ws('', Click_5, Click_4, Click_3, Click_2, Click_1) AS css_path
  FROM flat WHERE event_name = 'Click' AND page_location IS NOT NULL
),
click_texts AS (SELECT *, uri || '||' || css_path AS s FROM click_events),
distinct_texts AS (SELECT s, count(*) AS n FROM click_texts GROUP BY s),
holding AS (SELECT c.s, c.n, r.rule_no FROM distinct_texts c, click_rules r WHERE {RULE_HOLDS_SQL}),
first_rule AS (SELECT s, min(rule_no) AS rule_no FROM holding GROUP BY s),
history AS (
  SELECT t.export_id, t.event_timestamp, t.user_pseudo_id, t.uri, t.css_path, f.rule_no::INT AS rule_no,
         coalesce(r.label, t.s) AS label
  FROM click_texts t LEFT JOIN first_rule f ON t.s = f.s LEFT JOIN click_rules r ON f.rule_no = r.rule_no
)"""

LABEL_CLICK_HISTORY_SQL = "WITH" + _CLICK_HISTORY_CTES + "\nSELECT * FROM history"

UNMATCHED_CLICK_PATHS_SQL = "WITH" + _CLICK_HISTORY_CTES + """,
per AS (SELECT uri, css_path, count(*)::BIGINT AS clicks, count(DISTINCT user_pseudo_id)::BIGINT AS visitors
        FROM history WHERE rule_no IS NULL GROUP BY uri, css_path)
SELECT uri, css_path, clicks, visitors, (row_number() OVER (ORDER BY clicks DESC, uri, css_path))::BIGINT AS rank
FROM per"""

RULE_HIT_COUNTS_SQL = "WITH" + _CLICK_HISTORY_CTES + """,
per_rule AS (
  SELECT h.rule_no, sum(h.n)::BIGINT AS holds, sum(CASE WHEN h.rule_no = f.rule_no THEN h.n ELSE 0 END)::BIGINT AS hits
  FROM holding h JOIN first_rule f ON h.s = f.s GROUP BY h.rule_no
)
SELECT r.rule_no::INT AS rule_no, r.label, coalesce(p.hits, 0)::BIGINT AS hits, coalesce(p.holds, 0)::BIGINT AS holds,
       (coalesce(p.holds, 0) > 0 AND coalesce(p.hits, 0) = 0) AS shadowed
FROM click_rules r LEFT JOIN per_rule p ON r.rule_no = p.rule_no"""

# --- menu items ------------------------------------------------------------------------

_MENU_CTES = """
menu_rows AS (SELECT event_timestamp, user_pseudo_id, event_name, event_params, min(export_id) AS export_id
              FROM menu_events GROUP BY ALL),""" + _CLICK_HISTORY_CTES.replace("FROM web_events", "FROM menu_rows") + """,
added AS (SELECT t.event_seq FROM click_texts t JOIN first_rule f ON t.s = f.s JOIN click_rules r ON f.rule_no = r.rule_no
          WHERE r.label IN ('diner-menus-btn_quick_add', 'diner-menus-btn_add_item')),
item_rows AS (
  SELECT CASE WHEN event_name = 'view_item' THEN 'view' ELSE 'add' END AS kind, m.item_id, flat.user_pseudo_id, ga_session_id
  FROM flat LEFT JOIN menu_titles m
       ON m.title = list_filter(event_params, lambda x: x.key = 'page_title')[-1].value.string_value
  WHERE event_name = 'view_item' OR event_seq IN (SELECT event_seq FROM added)
)"""

MENU_ITEM_VIEWS_SQL = "WITH" + _MENU_CTES + """,
per AS (SELECT item_id, count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'add') AS add_clicks,
               count(DISTINCT user_pseudo_id) AS visitors FROM item_rows GROUP BY item_id),
items AS (SELECT i.item_id, coalesce(views, 0) AS views, coalesce(add_clicks, 0) AS add_clicks, coalesce(visitors, 0) AS visitors
          FROM (SELECT DISTINCT item_id FROM menu_titles) i LEFT JOIN per ON i.item_id = per.item_id)
SELECT *, row_number() OVER (ORDER BY views DESC, add_clicks DESC, item_id) AS rank FROM items
UNION ALL SELECT *, NULL FROM per WHERE item_id IS NULL"""

SUGGEST_MENU_ITEMS_SQL = "WITH" + _MENU_CTES + """,
visit_items AS (SELECT DISTINCT user_pseudo_id AS v, ga_session_id AS g, item_id FROM item_rows
                WHERE kind = 'add' AND item_id IS NOT NULL AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL),
own AS (SELECT item_id, count(*) AS visits FROM visit_items GROUP BY item_id),
together AS (SELECT a.item_id, b.item_id AS suggested_item_id, count(*) AS visits_together
             FROM visit_items a JOIN visit_items b ON a.v = b.v AND a.g = b.g AND a.item_id <> b.item_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY visits_together DESC, suggested_item_id) AS rank FROM together)
SELECT r.item_id, r.rank, r.suggested_item_id, r.visits_together, r.visits_together / own.visits AS share
FROM ranked r JOIN own ON r.item_id = own.item_id WHERE r.rank <= 5"""

# --- histories, durations and audits ---------------------------------------------------

_STATUS_PERIODS_CTES = """
dumps AS (SELECT DISTINCT order_id, snapshot_date, upper(trim(order_status)) AS order_status FROM order_records),
marked AS (SELECT *, CASE WHEN order_status IS DISTINCT FROM lag(order_status) OVER w THEN 1 ELSE 0 END AS changed
           FROM dumps WINDOW w AS (PARTITION BY order_id ORDER BY snapshot_date)),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY order_id ORDER BY snapshot_date) AS period FROM marked),
periods AS (SELECT order_id, period, any_value(order_status) AS order_status, min(snapshot_date) AS valid_from, count(*) AS dumps
            FROM numbered GROUP BY order_id, period),
history AS (
  SELECT order_id, order_status, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY period) AS valid_to, dumps
  FROM periods
)"""

ORDER_STATUS_HISTORY_SQL = "WITH" + _STATUS_PERIODS_CTES + "\nSELECT * FROM history"

ORDER_STATUS_AT_EVENT_SQL = "WITH" + EVENT_FACTS_CTES + "," + _STATUS_PERIODS_CTES + """
SELECT e.export_id, e.event_time, e.event_name, e.user_pseudo_id, e.filled_order_id AS order_id, h.order_status AS status_at_event,
       h.valid_from AS status_since, l.order_status AS latest_status
FROM enriched e
LEFT JOIN history h ON h.order_id = e.filled_order_id AND h.valid_from <= e.event_time::DATE
                    AND (h.valid_to IS NULL OR e.event_time::DATE < h.valid_to)
LEFT JOIN history l ON l.order_id = e.filled_order_id AND l.valid_to IS NULL
WHERE e.filled_order_id IS NOT NULL"""

CURRENT_ORDERS_OF_VISITS_SQL = "WITH" + EVENT_FACTS_CTES + """,
visits AS (
  SELECT user_pseudo_id, ga_session_id, max(event_time) AS last_event_at, count(DISTINCT "myCurrentOrderId") AS orders,
         max(CASE WHEN "myCurrentOrderId" IS NOT NULL THEN event_time END) AS order_seen_at
  FROM enriched WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL
)
SELECT v.user_pseudo_id, v.ga_session_id,
       (SELECT max(e."myCurrentOrderId") FROM enriched e WHERE e.user_pseudo_id = v.user_pseudo_id AND e.ga_session_id = v.ga_session_id
          AND e.event_time = v.order_seen_at) AS order_id,
       v.order_seen_at, v.last_event_at, v.orders, v.last_event_at < (SELECT max(last_event_at) FROM visits) - INTERVAL 30 MINUTE AS ended
FROM visits v"""

SESSION_DURATION_BY_OUTCOME_SQL = "WITH" + EVENT_FACTS_CTES + "," + _CURRENT_ORDERS_CTES + """,
spans AS (SELECT filled_order_id, epoch_us(max(event_time)) - epoch_us(min(event_time) FILTER (WHERE event_name = 'session_start')) AS us
          FROM enriched GROUP BY filled_order_id)
SELECT session_status, store_id, count(*) AS sessions, avg(us / 1e6) AS mean_seconds, median(us / 1e6) AS median_seconds,
       max(us / 1e6) AS longest_seconds
FROM spans JOIN current_orders ON filled_order_id = order_id
WHERE us IS NOT NULL AND session_snapshot IS NOT NULL GROUP BY session_status, store_id"""

REFRESH_DASHBOARD_SQL = "WITH" + PREPARED_FACTS_CTES + """
SELECT (event_time + INTERVAL 8 HOUR)::DATE AS day, store_id, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT user_pseudo_id) FILTER (WHERE uri = 'payment/approval') AS payers,
       1 - count(DISTINCT user_pseudo_id) FILTER (WHERE uri = 'payment/approval') / count(DISTINCT user_pseudo_id) AS attrition,
       avg(engagement_time_msec) AS mean_engagement,
       count(DISTINCT order_id) FILTER (WHERE session_status = 'Success') AS success_orders,
       count(DISTINCT order_id) FILTER (WHERE session_status = 'Failed') AS failed_orders
FROM prepared GROUP BY ALL"""

AUDIT_FACT_BUILD_SQL = "WITH" + PREPARED_FACTS_CTES + """,
stages AS (
  SELECT export_id, 'raw' AS stage FROM ev
  UNION ALL SELECT export_id, 'diner' FROM enriched
  UNION ALL SELECT export_id, 'audience' FROM audience
  UNION ALL SELECT export_id, 'matched' FROM audience WHERE filled_order_id IN (SELECT order_id FROM order_records)
  UNION ALL SELECT ev.export_id, 'fact' FROM facts JOIN ev ON facts.event_seq = ev.event_seq
  UNION ALL SELECT ev.export_id, 'prepared' FROM prepared JOIN ev ON prepared.event_seq = ev.event_seq
)
SELECT export_id, count(*) FILTER (WHERE stage = 'raw') AS raw_rows, count(*) FILTER (WHERE stage = 'diner') AS diner_rows,
       count(*) FILTER (WHERE stage = 'audience') AS audience_rows, count(*) FILTER (WHERE stage = 'matched') AS matched_rows,
       count(*) FILTER (WHERE stage = 'fact') AS fact_rows, count(*) FILTER (WHERE stage = 'prepared') AS prepared_rows
FROM stages GROUP BY export_id"""


RECONCILE_PAYMENTS_SQL = "WITH" + EVENT_FACTS_CTES + "," + _CURRENT_ORDERS_CTES + """,
seen AS (SELECT filled_order_id AS order_id, min(event_time) FILTER (WHERE uri = 'customer-receipt') AS approved_at
         FROM enriched WHERE filled_order_id IS NOT NULL GROUP BY 1),
recorded AS (SELECT DISTINCT order_id AS id FROM order_records),
every AS (SELECT id AS order_id FROM recorded UNION SELECT order_id FROM seen)
SELECT e.order_id, c.store_id, c.order_status, s.approved_at,
       CASE WHEN s.approved_at IS NOT NULL AND r.id IS NULL THEN 'unrecorded'
            WHEN s.approved_at IS NOT NULL AND coalesce(c.order_status NOT IN ('PAID', 'REFUNDED'), true) THEN 'unpaid'
            WHEN s.approved_at IS NULL AND c.order_status IN ('PAID', 'REFUNDED') AND r.id IS NOT NULL
            THEN CASE WHEN s.order_id IS NULL THEN 'no_events' ELSE 'not_seen' END END AS finding
FROM every e LEFT JOIN seen s ON s.order_id = e.order_id LEFT JOIN recorded r ON r.id = e.order_id
LEFT JOIN current_orders c ON c.order_id = e.order_id AND r.id IS NOT NULL"""


COMPARE_EXPORTS_SQL = "WITH" + FLAT_EVENTS_CTES + f""",
named AS (SELECT export_id, event_name, device.category AS device_category, device.browser AS browser, geo.country AS country,
                 {URI_SQL.format(u="page_location")} AS uri, engagement_time_msec, ga_session_number,
                 list_distinct(list_transform(event_params, lambda x: x.key)) AS keys FROM flat),
sizes AS (SELECT export_id, count(*) AS n, lag(export_id) OVER (ORDER BY export_id) AS previous_export FROM named GROUP BY export_id),
pairs AS (SELECT s.export_id, s.previous_export, s.n, p.n AS previous_n FROM sizes s JOIN sizes p ON s.previous_export = p.export_id),
texts AS (SELECT export_id, unnest(['event_name', 'device_category', 'browser', 'country', 'uri']) AS field,
                 unnest([event_name, device_category, browser, country, uri]) AS v FROM named),
key_names AS (SELECT DISTINCT export_id, unnest(keys) AS k FROM named),
pair_keys AS (SELECT DISTINCT p.export_id, k FROM pairs p JOIN key_names n ON n.export_id IN (p.export_id, p.previous_export)),
has_key AS (SELECT export_id, k, count(*) AS n FROM (SELECT export_id, unnest(keys) AS k FROM named) GROUP BY ALL),
text_counts AS (SELECT export_id, field, v, count(*) AS n FROM texts GROUP BY ALL),
text_values AS (SELECT p.*, f.field, f.v FROM pairs p JOIN (SELECT DISTINCT export_id AS e, field, v FROM text_counts) f ON f.e IN (p.export_id, p.previous_export)),
text_rows AS (
  SELECT DISTINCT t.*, coalesce(a.n, 0) / t.n AS share, coalesce(b.n, 0) / t.previous_n AS previous_share
  FROM text_values t
  LEFT JOIN text_counts a ON a.export_id = t.export_id AND a.field = t.field AND a.v IS NOT DISTINCT FROM t.v
  LEFT JOIN text_counts b ON b.export_id = t.previous_export AND b.field = t.field AND b.v IS NOT DISTINCT FROM t.v),
number_values AS (SELECT export_id, unnest(['engagement_time_msec', 'ga_session_number']) AS field,
                         unnest([engagement_time_msec, ga_session_number]) AS v FROM named),
number_lists AS (SELECT export_id, field, count(v) AS known, count(*) - count(v) AS missing FROM number_values GROUP BY ALL),
number_counts AS (SELECT export_id, field, v, count(*) AS n FROM number_values WHERE v IS NOT NULL GROUP BY ALL),
signed AS (SELECT p.export_id, c.field, c.v, c.n / l.known AS s FROM pairs p JOIN number_counts c USING (export_id) JOIN number_lists l USING (export_id, field)
           UNION ALL SELECT p.export_id, c.field, c.v, -c.n / l.known FROM pairs p JOIN number_counts c ON c.export_id = p.previous_export
           JOIN number_lists l ON l.export_id = c.export_id AND l.field = c.field),
apart AS (SELECT export_id, field, max(abs(total)) AS distance FROM
            (SELECT export_id, field, sum(sum(s)) OVER (PARTITION BY export_id, field ORDER BY v) AS total FROM signed GROUP BY export_id, field, v) GROUP BY ALL)
SELECT export_id, previous_export, field, sum(CASE WHEN v IS NULL THEN share ELSE 0 END) AS missing,
       sum(CASE WHEN v IS NULL THEN previous_share ELSE 0 END) AS previous_missing, round(sum(abs(share - previous_share)) / 2, 12) AS distance
FROM text_rows GROUP BY ALL
UNION ALL
SELECT p.export_id, p.previous_export, 'has ' || k, 0, 0, round(abs(coalesce(a.n, 0) / p.n - coalesce(b.n, 0) / p.previous_n), 12)
FROM pairs p JOIN pair_keys USING (export_id) LEFT JOIN has_key a USING (export_id, k) LEFT JOIN has_key b ON b.export_id = p.previous_export AND b.k = pair_keys.k
UNION ALL
SELECT p.export_id, p.previous_export, l.field, l.missing / p.n, b.missing / p.previous_n,
       CASE WHEN l.known > 0 AND b.known > 0 THEN round(d.distance, 12) END
FROM pairs p JOIN number_lists l USING (export_id) JOIN number_lists b ON b.export_id = p.previous_export AND b.field = l.field
LEFT JOIN apart d ON d.export_id = p.export_id AND d.field = l.field"""


def _path_levels(longest: int = 5) -> str:
    """One table per path length: each journey's paths and where the journey first completes them."""
    levels = ["ends_1 AS (SELECT j, failed, [step] AS path, min(n) AS n FROM numbered GROUP BY ALL)"]
    for k in range(2, longest + 1):
        levels.append(f"""grown_{k} AS (SELECT e.j, e.failed, list_append(e.path, s.step) AS path, min(s.n) AS n
           FROM ends_{k - 1} e JOIN numbered s ON s.j = e.j AND s.n > e.n GROUP BY ALL),
ends_{k} AS (SELECT * FROM grown_{k} WHERE path IN (SELECT path FROM grown_{k} GROUP BY path HAVING count(*) FILTER (WHERE failed) >= 0.1 * (SELECT failed FROM totals)))""")
    return ",\n".join(levels)


FREQUENT_FAILURE_PATHS_SQL = "WITH" + EVENT_FACTS_CTES + "," + _CURRENT_ORDERS_CTES + """,
steps AS (SELECT DISTINCT (e.user_pseudo_id, e.ga_session_id, e.filled_order_id) AS j, c.session_status = 'Failed' AS failed, e.event_time AS t,
                 CASE WHEN event_name = 'session_start' THEN 'session_start'
                      WHEN starts_with(uri, '?') OR starts_with(uri, 'payment') THEN 'payment/approval' ELSE uri END AS step
          FROM enriched e JOIN current_orders c ON c.order_id = e.filled_order_id
          WHERE c.session_status IN ('Failed', 'Success') AND e.user_pseudo_id IS NOT NULL AND e.ga_session_id IS NOT NULL),
changes AS (SELECT * FROM steps WHERE step IS NOT NULL QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY j ORDER BY t, step)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY j ORDER BY t, step) AS n FROM changes),
totals AS (SELECT count(DISTINCT j) FILTER (WHERE failed) AS failed, count(DISTINCT j) FILTER (WHERE NOT failed) AS successful FROM numbered),
""" + _path_levels() + """,
counts AS (SELECT path, count(*) FILTER (WHERE failed) AS f, count(*) FILTER (WHERE NOT failed) AS s
           FROM (FROM ends_2 UNION ALL FROM ends_3 UNION ALL FROM ends_4 UNION ALL FROM ends_5) GROUP BY path)
SELECT path[1] AS page_1, path[2] AS page_2, path[3] AS page_3, path[4] AS page_4, path[5] AS page_5, f AS failed_journeys,
       f / failed AS failed_share, s / nullif(successful, 0) AS success_share, (f / failed) / nullif(s / nullif(successful, 0), 0) AS lift
FROM counts, totals WHERE f > 0 AND f / failed >= 0.1"""
