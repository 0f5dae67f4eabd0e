"""The fact build: raw events plus order and session dumps into labelled event facts.

Three stages, in an order that changes results and so is kept:

1. ``enrich_events`` -- flatten parameters; over all hosts, stitch login ids and flag
   login-page visitors; keep diner hosts; name pages; fill the visit's order id.
2. ``select_audience`` -- keep every event of visitors who clicked with a known order or
   login outside store pages, then only their mobile events.
3. ``attach_orders_and_labels`` -- join orders to sessions, attach them by filled order
   id, build and label click paths, total engagement per order.

All stages see the whole input, so the result does not depend on how the input is cut
into files or partitions. Each stage is a lazy DataFrame; ``plans.staged`` runs them with
a saved checkpoint per stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.clicks import ClickRule, load_click_rules
from tabletrail.functions.pages import page_uri
from tabletrail.operators.audience import filter_diner_hosts, keep_engaged_visitors, keep_mobile
from tabletrail.operators.events import flatten_params
from tabletrail.operators.facts import attach_orders_and_labels, order_session_outcomes
from tabletrail.operators.identity import fill_visit_order_ids, with_visitor_traits
from tabletrail.sources.tables import spread_input

ENRICHED_COLUMNS = (
    "event_seq", "export_id", "event_timestamp", "event_time", "event_name", "user_pseudo_id", "user_id",
    "login_id", "visit_login_page", "page_location", "page_referrer", "uri", "ga_session_id",
    "ga_session_number", "engagement_time_msec", "myCurrentOrderId", "filled_order_id",
    "device_category", "Click_5", "Click_4", "Click_3", "Click_2", "Click_1",
)


FLAT_COLUMNS = (
    "event_seq", "export_id", "event_timestamp", "event_time", "event_name", "user_pseudo_id", "user_id",
    "device_category", "page_location", "page_referrer", "ga_session_id", "ga_session_number",
    "engagement_time_msec", "myCurrentOrderId", "Click_5", "Click_4", "Click_3", "Click_2", "Click_1",
)


def flatten_events(events: DataFrame) -> DataFrame:
    """Typed, flat event rows: the declared parameters pulled out of the nested list.

    Decoding the nested parameter list is the most expensive part of reading raw events,
    so it is done once; every later step reads only these narrow columns.
    """
    return flat_columns(spread_input(events))


def flat_columns(events: DataFrame) -> DataFrame:
    """``flatten_events`` in the tasks that hold the events."""
    flat = flatten_params(events).withColumn("device_category", F.col("device.category"))
    if "export_id" not in flat.columns:
        flat = flat.withColumn("export_id", F.lit(None).cast("string"))
    return flat.select(*FLAT_COLUMNS)


def enrich_flat(flat: DataFrame) -> DataFrame:
    """Stage 1 over flattened events."""
    traits = with_visitor_traits(flat, spread_on=("event_seq",))
    diner = filter_diner_hosts(traits)
    named = diner.withColumn("uri", page_uri("page_location"))
    filled = fill_visit_order_ids(named)
    return filled.select(*ENRICHED_COLUMNS)


def enrich_events(events: DataFrame) -> DataFrame:
    """Stage 1 over raw events carrying ``event_seq``."""
    return enrich_flat(flatten_events(events))


def select_audience(enriched: DataFrame) -> DataFrame:
    """Stage 2: mobile events of engaged visitors (visitors are chosen before the device filter)."""
    return keep_mobile(keep_engaged_visitors(enriched))


def attach_stage(audience: DataFrame, orders: DataFrame, sessions: DataFrame,
                 rules: Sequence[ClickRule], carry: Sequence[str] = ()) -> DataFrame:
    """Stage 3: orders joined to sessions first, then attached and labelled."""
    return attach_orders_and_labels(audience, order_session_outcomes(orders, sessions), rules, carry)


def build_event_facts(events: DataFrame, orders: DataFrame, sessions: DataFrame,
                      rules: DataFrame | Sequence[ClickRule], carry: Sequence[str] = ()) -> DataFrame:
    """The whole transform, as one lazy plan. ``carry`` keeps event columns such as
    ``export_id`` next to the fact columns."""
    compiled = load_click_rules(rules) if isinstance(rules, DataFrame) else list(rules)
    return attach_stage(select_audience(enrich_events(events)), orders, sessions, compiled, carry)
