"""SQL statements of the analyses over prepared facts, as independent test oracles.

Each constant is one DuckDB query over views named after the tables; it restates what the
matching operator in ``funnel``, ``engagement``, ``visits`` or ``stats`` computes.
"""

from __future__ import annotations

from tabletrail.plans.build_sql import PREPARED_FACTS_CTES
from tabletrail.schemas import FACT_SCHEMA

_STEP = "CASE WHEN event_name = 'session_start' THEN 'session_start' ELSE uri END"
_TRANSITION = "regexp_matches(css_label, '(?i)btn_to|btn-from|btn_back_from')"

_LAST_FACTS_CTES = PREPARED_FACTS_CTES + f""",
stepped AS (SELECT *, {_STEP} AS step FROM prepared),
last_facts AS (
  SELECT user_pseudo_id, event_time, step, session_status,
         coalesce(starts_with(step, 'payment'), false) AS ends_at_payment
  FROM (SELECT *, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_time DESC,
                                     step DESC NULLS LAST, session_status DESC NULLS LAST) AS rn
        FROM stepped WHERE user_pseudo_id IS NOT NULL)
  WHERE rn = 1
)"""

_FUNNEL_REPORT_CTES = _LAST_FACTS_CTES + """,
step_pairs AS (
  SELECT step, user_pseudo_id AS v FROM stepped
  UNION ALL SELECT uri, NULL FROM prepared
),
outcome_rows AS (
  SELECT lower(session_status) AS step, 1 AS w FROM last_facts WHERE ends_at_payment AND session_status IS NOT NULL
  UNION ALL SELECT 'success', 0 UNION ALL SELECT 'failed', 0
),
report AS (
  SELECT 'step' AS kind, step, count(DISTINCT v)::BIGINT AS visitors FROM step_pairs GROUP BY step
  UNION ALL
  SELECT 'outcome', step, sum(w)::BIGINT FROM outcome_rows GROUP BY step
)"""

FUNNEL_REPORT_SQL = "WITH" + _FUNNEL_REPORT_CTES + "\nSELECT * FROM report"

LAST_STEP_PER_VISITOR_SQL = "WITH" + _LAST_FACTS_CTES + "\nSELECT * FROM last_facts"

FUNNEL_ATTRITION_SQL = "WITH" + _FUNNEL_REPORT_CTES + """,
chosen AS (
  SELECT * FROM (VALUES (1, 'step', 'session_start', NULL), (2, 'step', 'menus', 1), (3, 'step', 'tab', 2),
                        (4, 'step', 'payment/approval', 3), (5, 'outcome', 'success', 4),
                        (6, 'outcome', 'failed', 4)) AS t(position, kind, step, prev)
),
counted AS (
  SELECT c.position, c.step, c.prev, coalesce(r.visitors, 0)::BIGINT AS visitors
  FROM chosen c LEFT JOIN report r ON c.kind = r.kind AND c.step = r.step
)
SELECT a.position::INT AS position, a.step, a.visitors,
       (row_number() OVER (ORDER BY a.visitors DESC, a.position))::INT AS rank_by_count,
       CASE WHEN b.visitors > 0 THEN a.visitors / b.visitors END AS conversion,
       1 - CASE WHEN b.visitors > 0 THEN a.visitors / b.visitors END AS drop_off
FROM counted a LEFT JOIN counted b ON a.prev = b.position"""

FAILED_VISIT_EXIT_PAGES_SQL = "WITH" + _LAST_FACTS_CTES + """,
per AS (SELECT session_status, step, count(*)::BIGINT AS visitors FROM last_facts GROUP BY session_status, step)
SELECT session_status, step, visitors, visitors / sum(visitors) OVER (PARTITION BY session_status) AS share FROM per"""

ENGAGEMENT_BY_LABEL_SQL = "WITH" + PREPARED_FACTS_CTES + """,
labelled AS (
  SELECT 'all' AS cohort, css_label, engagement_time_msec FROM prepared WHERE css_label IS NOT NULL
  UNION ALL
  SELECT session_status, css_label, engagement_time_msec FROM prepared
  WHERE css_label IS NOT NULL AND session_status IS NOT NULL
)
SELECT cohort, css_label, count(*)::BIGINT AS facts, avg(engagement_time_msec) AS mean,
       round(avg(engagement_time_msec) / 1000.0, 2) AS mean_seconds
FROM labelled GROUP BY cohort, css_label"""

_TOP_LABELS_CTES = PREPARED_FACTS_CTES + """,
labelled AS (
  SELECT 'all' AS cohort, css_label, engagement_time_msec FROM prepared WHERE css_label IS NOT NULL
  UNION ALL
  SELECT 'failed', css_label, engagement_time_msec FROM prepared
  WHERE css_label IS NOT NULL AND session_status = 'Failed'
),
per_label AS (SELECT cohort, css_label, avg(engagement_time_msec) AS mean FROM labelled GROUP BY cohort, css_label),
label_counts AS (SELECT cohort, count(*)::BIGINT AS label_count FROM per_label GROUP BY cohort),
ranked AS (
  SELECT cohort, css_label, mean, row_number() OVER (PARTITION BY cohort ORDER BY mean DESC, css_label) AS rank
  FROM per_label WHERE mean IS NOT NULL
),
top AS (
  SELECT r.cohort, r.rank::INT AS rank, r.css_label, r.mean, round(r.mean / 1000.0, 2) AS mean_seconds, c.label_count
  FROM ranked r JOIN label_counts c ON r.cohort = c.cohort WHERE r.rank <= 20
)"""

TOP_ENGAGEMENT_LABELS_SQL = "WITH" + _TOP_LABELS_CTES + "\nSELECT * FROM top"

SCROLLING_LABEL_RANK_SQL = "WITH" + _TOP_LABELS_CTES + """
SELECT cohort, rank, mean, mean_seconds, label_count FROM top
WHERE css_label = 'diner-menus-horizontal_scroll_items'"""

_GAPS_CTES = PREPARED_FACTS_CTES + f""",
means AS (
  SELECT css_label, avg(engagement_time_msec) AS mean_all,
         avg(CASE WHEN session_status = 'Failed' THEN engagement_time_msec END) AS mean_failed,
         avg(CASE WHEN session_status = 'Success' THEN engagement_time_msec END) AS mean_success
  FROM prepared WHERE {_TRANSITION} GROUP BY css_label
),
gaps AS (
  SELECT css_label,
         CASE WHEN regexp_matches(css_label, '(from|to)') THEN regexp_extract(css_label, '(from|to).*', 0) END AS short_label,
         mean_all, mean_failed, mean_success, mean_failed > mean_success AS failed_slower,
         abs(mean_failed - mean_success) AS gap, round(abs(mean_failed - mean_success) / 1000.0, 2) AS gap_seconds
  FROM means
)"""

TRANSITION_ENGAGEMENT_GAPS_SQL = "WITH" + _GAPS_CTES + "\nSELECT * FROM gaps"

LARGEST_TRANSITION_GAP_SQL = "WITH" + _GAPS_CTES + """
SELECT css_label, gap, round(gap / 1000.0, 2) AS gap_seconds FROM gaps WHERE gap IS NOT NULL
ORDER BY gap DESC, css_label LIMIT 1"""

TRANSITION_CLICK_COUNTS_SQL = "WITH" + PREPARED_FACTS_CTES + f"""
SELECT css_label, session_status, count(*)::BIGINT AS clicks, count(DISTINCT user_pseudo_id)::BIGINT AS visitors
FROM prepared WHERE event_name = 'Click' AND {_TRANSITION} GROUP BY css_label, session_status"""

VISITORS_BY_OUTCOME_SQL = "WITH" + PREPARED_FACTS_CTES + """,
per AS (SELECT session_status, count(DISTINCT user_pseudo_id)::BIGINT AS visitors FROM prepared
        WHERE session_status IS NOT NULL GROUP BY session_status)
SELECT session_status, visitors, (row_number() OVER (ORDER BY visitors DESC, session_status))::INT AS rank FROM per"""

RECURRING_CUSTOMERS_SQL = "WITH" + PREPARED_FACTS_CTES + """,
per AS (SELECT customer_id, count(DISTINCT user_pseudo_id)::BIGINT AS visitors FROM prepared
        WHERE customer_id IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY customer_id
        HAVING count(DISTINCT user_pseudo_id) > 1)
SELECT customer_id, visitors, (SELECT count(*) FROM per)::BIGINT AS recurring_total FROM per"""

DISTINCT_LABELS_SQL = "WITH" + PREPARED_FACTS_CTES + """,
per AS (SELECT css_label AS value, count(*)::BIGINT AS facts FROM prepared GROUP BY css_label)
SELECT value, facts, (SELECT count(value) FROM per)::BIGINT AS distinct_non_null FROM per"""

PAGE_TRANSITIONS_SQL = "WITH" + PREPARED_FACTS_CTES + """,
paired AS (
  SELECT user_pseudo_id, uri, lag(uri) OVER w AS prev_uri, row_number() OVER w AS rn
  FROM prepared WHERE user_pseudo_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_time, event_seq)
)
SELECT prev_uri AS from_uri, uri AS to_uri, count(*)::BIGINT AS moves, count(DISTINCT user_pseudo_id)::BIGINT AS visitors
FROM paired WHERE rn > 1 AND prev_uri IS DISTINCT FROM uri GROUP BY prev_uri, uri"""

TIME_TO_PAYMENT_SQL = "WITH" + PREPARED_FACTS_CTES + """,
starts AS (SELECT user_pseudo_id, min(event_time) AS first_start FROM prepared
           WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id),
pays AS (
  SELECT s.user_pseudo_id, p.event_time, p.session_status,
         row_number() OVER (PARTITION BY s.user_pseudo_id ORDER BY p.event_time, p.session_status NULLS FIRST) AS rn
  FROM starts s JOIN prepared p
    ON p.user_pseudo_id = s.user_pseudo_id AND p.event_time >= s.first_start AND starts_with(p.uri, 'payment')
)
SELECT s.user_pseudo_id, s.first_start, p.event_time AS first_payment,
       (epoch_us(p.event_time) - epoch_us(s.first_start)) / 1e6 AS seconds, p.session_status
FROM starts s LEFT JOIN (SELECT * FROM pays WHERE rn = 1) p ON s.user_pseudo_id = p.user_pseudo_id"""

NEW_VS_RETURNING_VISITORS_SQL = "WITH" + PREPARED_FACTS_CTES + """
SELECT CASE WHEN ga_session_number = 1 THEN 'new' WHEN ga_session_number > 1 THEN 'returning' ELSE 'unknown' END AS segment,
       count(*)::BIGINT AS facts, count(DISTINCT user_pseudo_id)::BIGINT AS visitors,
       avg(engagement_time_msec) AS mean_engagement,
       count(DISTINCT CASE WHEN session_status = 'Success' THEN user_pseudo_id END)::BIGINT AS success_visitors
FROM prepared GROUP BY 1"""

DAILY_STORE_FUNNEL_SQL = "WITH" + PREPARED_FACTS_CTES + f"""
SELECT store_id, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS day, {_STEP} AS step,
       count(DISTINCT user_pseudo_id)::BIGINT AS visitors
FROM prepared
WHERE store_id IS NOT NULL AND {_STEP} IN ('session_start', 'menus', 'tab', 'payment/approval')
GROUP BY 1, 2, 3 HAVING count(DISTINCT user_pseudo_id) > 0"""

ORDER_ENGAGEMENT_TOTALS_SQL = "WITH" + PREPARED_FACTS_CTES.split(",\nmembers AS")[0] + """
SELECT order_id, count(*)::BIGINT AS facts, coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec_total
FROM facts WHERE order_id IS NOT NULL GROUP BY order_id"""


_PROFILE_COLUMNS = ("column", "spark_type", "rows", "missing", "distinct_values", "min_text", "max_text",
                    "mean", "stddev", "q1", "median", "q3", "top_value", "top_count")


def _profile_query() -> str:
    numeric = {"bigint", "int", "double"}
    parts = []
    for f in FACT_SCHEMA.fields:
        c, t = f'"{f.name}"', f.dataType.simpleString()
        if t in numeric:
            stats = (f"avg({c}::DOUBLE), stddev_samp({c}::DOUBLE), quantile_cont({c}::DOUBLE, 0.25), "
                     f"quantile_cont({c}::DOUBLE, 0.5), quantile_cont({c}::DOUBLE, 0.75)")
        else:
            stats = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
        parts.append(
            f"SELECT '{f.name}', '{t}', count(*)::BIGINT, (count(*) - count({c}))::BIGINT, "
            f"count(DISTINCT {c})::BIGINT, min({c})::VARCHAR, max({c})::VARCHAR, {stats}, "
            f"(SELECT v FROM (SELECT {c}::VARCHAR AS v, count(*) AS n FROM prepared WHERE {c} IS NOT NULL "
            f"GROUP BY 1 ORDER BY n DESC, v LIMIT 1)), "
            f"(SELECT max(n) FROM (SELECT count(*) AS n FROM prepared WHERE {c} IS NOT NULL GROUP BY {c}))::BIGINT "
            f"FROM prepared")
    cols = ", ".join(f'"{c}"' for c in _PROFILE_COLUMNS)
    return ("WITH" + PREPARED_FACTS_CTES + f",\nprofile({cols}) AS (\n" + "\nUNION ALL\n".join(parts) + "\n)\n"
            "SELECT * FROM profile")


# Minimum and maximum are taken on the typed column, then written as text.
PROFILE_FACT_COLUMNS_SQL = _profile_query()


ORDERED_FUNNEL_SQL = "WITH" + PREPARED_FACTS_CTES + f""",
places AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'menus'), (3, 'tab'), (4, 'payment/approval')) AS t(position, step)),
scoped AS (SELECT *, {_STEP} AS step FROM prepared UNION ALL SELECT * REPLACE (NULL AS store_id), {_STEP} FROM prepared WHERE store_id IS NOT NULL),
hits AS (SELECT DISTINCT store_id, user_pseudo_id AS v, position, epoch_us(event_time) AS t
         FROM scoped JOIN places USING (step) WHERE user_pseudo_id IS NOT NULL),
from_2 AS (SELECT *, max(CASE WHEN position = 1 THEN t END) OVER w AS s2 FROM hits WINDOW w AS (PARTITION BY store_id, v ORDER BY t)),
from_3 AS (SELECT *, max(CASE WHEN position = 2 THEN s2 END) OVER w AS s3 FROM from_2 WINDOW w AS (PARTITION BY store_id, v ORDER BY t)),
from_4 AS (SELECT *, max(CASE WHEN position = 3 THEN s3 END) OVER w AS s4 FROM from_3 WINDOW w AS (PARTITION BY store_id, v ORDER BY t)),
took AS (SELECT store_id, v, position, min(t - CASE position WHEN 1 THEN t WHEN 2 THEN s2 WHEN 3 THEN s3 ELSE s4 END) AS us
         FROM from_4 GROUP BY ALL),
done AS (SELECT store_id, position, count(*) AS visitors, median(us / 1e6) AS median_seconds FROM took WHERE us <= 7200000000 GROUP BY ALL),
stores AS (SELECT store_id FROM prepared UNION SELECT NULL),
counted AS (SELECT s.store_id, p.position, p.step, coalesce(d.visitors, 0)::BIGINT AS visitors, d.median_seconds
            FROM stores s CROSS JOIN places p LEFT JOIN done d ON d.position = p.position AND d.store_id IS NOT DISTINCT FROM s.store_id)
SELECT store_id, position, step, visitors, visitors / nullif(lag(visitors) OVER (PARTITION BY store_id ORDER BY position), 0) AS conversion, median_seconds
FROM counted"""


STORE_ACTIVE_VISITORS_SQL = "WITH" + PREPARED_FACTS_CTES + """,
present AS (SELECT DISTINCT (event_time + INTERVAL 8 HOUR)::DATE AS d, store_id, user_pseudo_id AS v FROM prepared),
scopes AS (SELECT * FROM present WHERE store_id IS NOT NULL UNION ALL SELECT DISTINCT d, NULL, v FROM present),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM present),
ages AS (SELECT day, store_id, v, min(day - d) AS newest, bool_or(day - d BETWEEN 7 AND 13) AS before
         FROM days JOIN scopes ON day - d BETWEEN 0 AND 27 GROUP BY ALL)
SELECT day, store_id, count(*) FILTER (WHERE newest = 0) AS visitors_1d, count(*) FILTER (WHERE newest < 7) AS visitors_7d,
       count(*) AS visitors_28d, count(*) FILTER (WHERE newest < 7 AND before) AS returning_7d
FROM ages GROUP BY day, store_id"""
