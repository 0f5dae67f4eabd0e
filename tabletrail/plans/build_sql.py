"""The fact build written as one SQL query, as an independent statement of what it computes.

It runs on DuckDB over views named after the tables and serves as the test oracle for the
Spark plan. ``event_seq`` is the row's position in the ``web_events`` file, which is what
the Spark reader assigns for a single-file table.
"""

from __future__ import annotations

from tabletrail.schemas import INT_PARAM_KEYS, TEXT_PARAM_KEYS


def text_param_sql(key: str) -> str:
    return f"list_filter(event_params, lambda x: x.key = '{key}')[-1].value.string_value AS \"{key}\""


def int_param_sql(key: str) -> str:
    entry = f"list_filter(event_params, lambda x: x.key = '{key}')[-1].value"
    return (f"coalesce({entry}.int_value, CASE WHEN regexp_full_match({entry}.string_value, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({entry}.string_value AS BIGINT) END) AS \"{key}\"")


PARAM_COLUMNS_SQL = ",\n    ".join([text_param_sql(k) for k in TEXT_PARAM_KEYS] + [int_param_sql(k) for k in INT_PARAM_KEYS])

# Page name of a URL: text after the last 'example.com/', then the first matching rule.
URI_SQL = """CASE
      WHEN contains(string_split({u}, 'example.com/')[-1], 'callback') THEN 'callback_from_sns'
      WHEN contains(string_split({u}, 'example.com/')[-1], 'auth') THEN 'auth'
      WHEN contains(string_split({u}, 'example.com/')[-1], 'token') THEN 'token'
      WHEN contains(string_split({u}, 'example.com/')[-1], 'customer-receipt?resultCode=0000&status=approvement') THEN 'customer-receipt'
      WHEN contains(string_split({u}, 'example.com/')[-1], 'payments/receipt?') THEN 'payments/receipt'
      ELSE string_split({u}, 'example.com/')[-1] END"""

# Whether a click rule holds on the rule text s.
RULE_HOLDS_SQL = """(r.page_test IS NULL
       OR (r.page_test = 'starts' AND starts_with(c.s, r.page_value))
       OR (r.page_test = 'contains' AND contains(c.s, r.page_value)))
  AND (r.text_test IS NULL OR (
       (r.text_test = 'contains' AND contains(
          CASE r.text_part WHEN 'last' THEN string_split(c.s, '>')[-1] WHEN 'id' THEN string_split(c.s, 'div#')[-1] ELSE c.s END,
          r.text_value))
    OR (r.text_test = 'starts' AND starts_with(
          CASE r.text_part WHEN 'last' THEN string_split(c.s, '>')[-1] WHEN 'id' THEN string_split(c.s, 'div#')[-1] ELSE c.s END,
          r.text_value))
    OR (r.text_test = 'regex' AND regexp_matches(
          CASE r.text_part WHEN 'last' THEN string_split(c.s, '>')[-1] WHEN 'id' THEN string_split(c.s, 'div#')[-1] ELSE c.s END,
          r.text_value))))"""

FLAT_EVENTS_CTES = f"""
ev AS (
  SELECT *, (row_number() OVER ()) - 1 AS event_seq FROM web_events
),
flat AS (
  SELECT ev.*, make_timestamp(event_timestamp) AS event_time,
    {PARAM_COLUMNS_SQL}
  FROM ev
)"""

EVENT_FACTS_CTES = FLAT_EVENTS_CTES + f""",
traits AS (
  SELECT user_pseudo_id AS tv, max(user_id) AS max_login,
         CASE WHEN bool_or(contains(page_location, 'callback')) THEN true END AS login_page
  FROM flat WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
),
stitched AS (
  SELECT flat.*, CASE WHEN user_pseudo_id IS NOT NULL THEN coalesce(flat.user_id, traits.max_login) END AS login_id,
         traits.login_page AS visit_login_page
  FROM flat LEFT JOIN traits ON flat.user_pseudo_id = traits.tv
),
diner AS (
  SELECT *, {URI_SQL.format(u='page_location')} AS uri, device.category AS device_category
  FROM stitched WHERE regexp_matches(page_location, 'sg.example|order.example')
),
enriched AS (
  SELECT *, CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL THEN coalesce(
      last_value(myCurrentOrderId IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, ga_session_id
          ORDER BY event_timestamp, myCurrentOrderId NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(myCurrentOrderId IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, ga_session_id
          ORDER BY event_timestamp, myCurrentOrderId NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
    END AS filled_order_id
  FROM diner
),
engaged AS (
  SELECT DISTINCT user_pseudo_id FROM enriched
  WHERE event_name = 'Click' AND NOT coalesce(starts_with(uri, 'stores'), false)
    AND (filled_order_id IS NOT NULL OR login_id IS NOT NULL) AND user_pseudo_id IS NOT NULL
),
audience AS (
  SELECT * FROM enriched WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM engaged) AND device_category = 'mobile'
),
outcomes AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.login_status, o.member_type, o.store_id,
         s.session_status, s.party_size
  FROM order_records o LEFT JOIN dining_sessions s ON o.order_id = s.order_id
),
attached AS (
  SELECT a.event_seq, a.event_time, a.event_name, a.user_pseudo_id, a.page_location, a.page_referrer,
         a.engagement_time_msec, o.order_id, o.customer_id, o.order_status, o.login_status, o.session_status,
         o.party_size,
         CASE WHEN a.event_name = 'Click' THEN a.uri || '||' || concat_ws('', a.Click_5, a.Click_4, a.Click_3, a.Click_2, a.Click_1)
              ELSE concat_ws('', a.Click_5, a.Click_4, a.Click_3, a.Click_2, a.Click_1) END AS css_path,
         a.ga_session_number, a.uri, o.member_type, o.store_id
  FROM audience a LEFT JOIN outcomes o ON a.filled_order_id = o.order_id
),
click_texts AS (SELECT DISTINCT css_path AS s FROM attached WHERE event_name = 'Click' AND css_path IS NOT NULL),
click_hits AS (
  SELECT c.s, min(r.rule_no) AS rule_no FROM click_texts c, click_rules r
  WHERE {RULE_HOLDS_SQL}
  GROUP BY c.s
),
click_labels AS (
  SELECT h.s, h.rule_no, r.label FROM click_hits h JOIN click_rules r ON h.rule_no = r.rule_no
),
order_totals AS (
  SELECT order_id, coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec_total
  FROM attached WHERE order_id IS NOT NULL GROUP BY order_id
),
facts AS (
  SELECT t.event_seq, t.event_time, t.event_name, t.user_pseudo_id, t.page_location, t.page_referrer,
         t.engagement_time_msec, t.order_id, t.customer_id, t.order_status, t.login_status, t.session_status,
         t.party_size, t.css_path, t.ga_session_number, t.uri, t.member_type, t.store_id,
         ot.engagement_msec_total,
         CASE WHEN t.event_name = 'Click' THEN coalesce(cl.label, t.css_path) END AS css_label
  FROM attached t
  LEFT JOIN order_totals ot ON t.order_id = ot.order_id
  LEFT JOIN click_labels cl ON t.css_path = cl.s
)"""

EVENT_FACTS_SQL = "WITH" + EVENT_FACTS_CTES + "\nSELECT * FROM facts"

PREPARED_FACTS_CTES = EVENT_FACTS_CTES + """,
members AS (SELECT * FROM facts WHERE member_type IS NOT NULL),
prepared AS (
  SELECT event_seq, event_time, event_name, user_pseudo_id, page_location, page_referrer, engagement_time_msec,
         order_id, customer_id, order_status, login_status, session_status, party_size, css_path,
         ga_session_number,
         CASE WHEN starts_with(uri, '?') OR starts_with(uri, 'payment') THEN 'payment/approval' ELSE uri END AS uri,
         member_type, store_id, engagement_msec_total,
         CASE WHEN contains(css_label, 'callback') THEN 'callback'
              WHEN contains(css_label, 'token') THEN 'token' ELSE css_label END AS css_label
  FROM members
  WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM members WHERE event_name = 'session_start')
)"""

PREPARED_FACTS_SQL = "WITH" + PREPARED_FACTS_CTES + "\nSELECT * FROM prepared"
