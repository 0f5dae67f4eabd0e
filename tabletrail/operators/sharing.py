"""Facts for outside analysts, without what could tell who a diner is."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids and the names of the columns that hold their pseudonyms.
PSEUDONYMS = {"user_pseudo_id": "visitor", "customer_id": "customer", "order_id": "order_ref"}
#: Labels that the preparation of facts gives besides those of the rule table.
LOGIN_LABELS = ("callback", "token")


def pseudonym(column: str, key: bytes) -> Column:
    """A keyed digest of an id; null stays null. Equal ids of different columns get different pseudonyms.

    Without the key, ids can't be found by trying all of them. The key travels inside the function that
    the tasks run: as an SQL literal it would show in plans and event logs.
    """
    own_key = hmac.new(key, column.encode(), hashlib.sha256).digest()

    def digests(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(own_key, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return F.pandas_udf(digests, "string")(F.col(column).cast("string"))


def anonymous_facts(prepared: DataFrame, labels: Iterable[str], key: bytes) -> DataFrame:
    """Prepared facts with pseudonyms for ids, pages without their query, and only labels that are known.

    Labels that aren't in ``labels`` are raw click paths, which can hold page addresses; they become null.
    Columns that aren't named here are left out, so a new column of the facts is not shared by accident.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    label = F.when(F.col("css_label").isin(*{*labels, *LOGIN_LABELS} - {None}), F.col("css_label"))
    return prepared.select(
        *[pseudonym(column, key).alias(name) for column, name in PSEUDONYMS.items()], "event_time", "event_name",
        F.regexp_extract("uri", "^[^?#]*", 0).alias("page"), label.alias("label"), "engagement_time_msec", "ga_session_number",
        "session_status", "party_size", "member_type", "store_id")
