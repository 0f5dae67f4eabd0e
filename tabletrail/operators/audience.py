"""Row and visitor selections: hosts, engaged visitors, devices, members, QR-scan visitors.

Visitor selections keep or drop whole visitors. They aggregate a flag per visitor
(partial aggregation, so a hot visitor costs one row per map task) and semi-join it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.pages import DINER_HOSTS, on_hosts


def filter_diner_hosts(events: DataFrame, url: str = "page_location", pattern: str = DINER_HOSTS) -> DataFrame:
    """Events whose URL matches the diner host pattern; a null URL is dropped."""
    return events.filter(on_hosts(url, pattern))


def keep_visitors_where(events: DataFrame, condition, visitor: str = "user_pseudo_id") -> DataFrame:
    """All rows of the visitors having at least one row where ``condition`` holds."""
    qualifying = (events.filter(F.col(visitor).isNotNull())
                  .groupBy(F.col(visitor).alias("__v"))
                  .agg(F.max(F.coalesce(condition, F.lit(False))).alias("__q"))
                  .filter("__q").select("__v"))
    return events.join(qualifying, events[visitor] == qualifying["__v"], "left_semi")


def engaged_condition(event_name: str = "event_name", uri: str = "uri", order: str = "filled_order_id",
                      login: str = "login_id"):
    """A click with a known order or login, outside the store pages (a null page passes)."""
    outside_stores = ~F.coalesce(F.col(uri).startswith("stores"), F.lit(False))
    known = F.col(order).isNotNull() | F.col(login).isNotNull()
    return (F.col(event_name) == "Click") & outside_stores & known


def keep_engaged_visitors(enriched: DataFrame) -> DataFrame:
    """All events of visitors who clicked with a known order or login outside store pages."""
    return keep_visitors_where(enriched, engaged_condition())


def keep_mobile(events: DataFrame, category: str = "device_category") -> DataFrame:
    return events.filter(F.col(category) == "mobile")


def keep_started_visitors(events: DataFrame, visitor: str = "user_pseudo_id",
                          event_name: str = "event_name") -> DataFrame:
    """All events of visitors with at least one ``session_start`` (QR scan) event."""
    return keep_visitors_where(events, F.col(event_name) == "session_start", visitor)


def keep_known_members(facts: DataFrame, member: str = "member_type") -> DataFrame:
    return facts.filter(F.col(member).isNotNull())
