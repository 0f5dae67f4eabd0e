"""Page names (URIs) and host tests for the ordering site's URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text after the last occurrence of this marker is the page path and query.
SITE_MARKER = "example.com/"

# Diner-facing hosts. Unanchored regular expression whose dots match any character.
DINER_HOSTS = "sg.example|order.example"

# Page-name rules, first match wins: (substring of the path, page name).
URI_RULES = (
    ("callback", "callback_from_sns"),
    ("auth", "auth"),
    ("token", "token"),
    ("customer-receipt?resultCode=0000&status=approvement", "customer-receipt"),
    ("payments/receipt?", "payments/receipt"),
)

# Page names that start with these prefixes are all the payment approval page.
PAYMENT_PREFIXES = ("?", "payment")
PAYMENT_PAGE = "payment/approval"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_uri(url: str | Column, marker: str = SITE_MARKER,
             rules: Sequence[tuple[str, str]] = URI_RULES) -> Column:
    """The site's page name for a URL; null stays null.

    Takes the text after the last ``marker`` (the whole URL when it is absent), then the
    first rule whose substring it contains; otherwise the text itself, query included.
    """
    path = F.substring_index(_col(url), marker, -1)
    expr = None
    for needle, name in rules:
        cond = path.contains(needle)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return path if expr is None else expr.otherwise(path)


def on_hosts(url: str | Column, pattern: str = DINER_HOSTS) -> Column:
    """True when the URL matches the host pattern anywhere; null URL gives null."""
    return _col(url).rlike(pattern)


def payment_uri(uri: str | Column) -> Column:
    """Page names starting with ``?`` or ``payment`` become ``payment/approval``."""
    col = _col(uri)
    cond = None
    for prefix in PAYMENT_PREFIXES:
        c = col.startswith(prefix)
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit(PAYMENT_PAGE)).otherwise(col)


def funnel_step(event_name: str | Column = "event_name", uri: str | Column = "uri") -> Column:
    """A fact's funnel step: ``session_start`` for QR scans, else its page name."""
    return F.when(_col(event_name) == "session_start", F.lit("session_start")).otherwise(_col(uri))
