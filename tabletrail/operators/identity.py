"""Who the visitor is and which order an event belongs to.

Per-visitor facts (greatest login id, ever visited the login callback) are partial
aggregates joined back to the events, not windows: partial aggregation collapses a hot
visitor's rows map-side, and adaptive execution splits the join-back if one visitor's
rows dominate a partition. The per-visit order fill is an ordered scan, done in time
buckets so that one long visit is not one task (see ``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.operators.joins import left_join_spread_nulls
from tabletrail.operators.ordered import HOUR_MICROS, fill_forward_then_back

LOGIN_CALLBACK = "callback"


def greatest_logins(events: DataFrame, visitor: str = "user_pseudo_id", user_id: str = "user_id") -> DataFrame:
    """The greatest login id of every visitor who has one. Only events with a login id are shuffled."""
    return (events.filter(F.col(visitor).isNotNull() & F.col(user_id).isNotNull())
            .groupBy(F.col(visitor).alias("__visitor")).agg(F.max(user_id).alias("__max_login")))


def callback_visitors(events: DataFrame, visitor: str = "user_pseudo_id", url: str = "page_location") -> DataFrame:
    """Visitors who ever hit a login callback URL. Only events on such pages are shuffled."""
    return (events.filter(F.col(visitor).isNotNull() & F.col(url).contains(LOGIN_CALLBACK))
            .select(F.col(visitor).alias("__visitor")).distinct().withColumn("visit_login_page", F.lit(True)))


def _login_id(visitor: str, user_id: str) -> Column:
    return F.when(F.col(visitor).isNotNull(), F.coalesce(F.col(user_id), F.col("__max_login")))


def with_visitor_traits(events: DataFrame, visitor: str = "user_pseudo_id", user_id: str = "user_id",
                        url: str = "page_location", spread_on: tuple[str, ...] = ("event_timestamp",)) -> DataFrame:
    """Adds ``login_id`` (own login id, else the visitor's greatest) and ``visit_login_page``
    (true for every event of a visitor who ever hit a login callback URL, else null). Events without
    a visitor get null for both.

    Both are computed over every row given, so call this before any host filter.
    """
    traits = greatest_logins(events, visitor, user_id).join(callback_visitors(events, visitor, url), "__visitor", "full")
    joined = left_join_spread_nulls(events, traits, visitor, "__visitor", list(spread_on))
    return joined.withColumn("login_id", _login_id(visitor, user_id)).drop("__visitor", "__max_login")


def stitch_login_ids(events: DataFrame, visitor: str = "user_pseudo_id", user_id: str = "user_id") -> DataFrame:
    """Adds ``login_id``: the event's login id, else the visitor's greatest login id."""
    joined = left_join_spread_nulls(events, greatest_logins(events, visitor, user_id), visitor, "__visitor",
                                    ["event_timestamp"])
    return joined.withColumn("login_id", _login_id(visitor, user_id)).drop("__visitor", "__max_login")


def flag_login_visitors(events: DataFrame, visitor: str = "user_pseudo_id", url: str = "page_location") -> DataFrame:
    """Adds ``visit_login_page``: true on every event of visitors who hit a callback URL."""
    return left_join_spread_nulls(events, callback_visitors(events, visitor, url), visitor, "__visitor",
                                  ["event_timestamp"]).drop("__visitor")


def fill_visit_order_ids(events: DataFrame, visitor: str = "user_pseudo_id", visit: str = "ga_session_id",
                         ts: str = "event_timestamp", order: str = "myCurrentOrderId",
                         out: str = "filled_order_id", bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Adds the visit's current order id: carried forward in time, leading gaps back-filled.

    Within a visit events are ordered by time, ties by order id with nulls first. Rows with
    a null visitor or visit id get null.
    """
    return fill_forward_then_back(events, [visitor, visit], ts, order, out, bucket_micros)
