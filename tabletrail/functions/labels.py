"""Label clean-up and selections used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of buttons that move the diner between pages (matched ignoring case).
TRANSITION_MARKERS = ("btn_to", "btn-from", "btn_back_from")
# The short form of a transition label starts at its first 'from' or 'to'.
SHORT_LABEL_PATTERN = r"(?s)(from|to).*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_label(label: str | Column) -> Column:
    """Labels containing ``callback`` become ``callback``; else containing ``token`` become ``token``."""
    col = _col(label)
    return (F.when(col.contains("callback"), F.lit("callback"))
            .when(col.contains("token"), F.lit("token"))
            .otherwise(col))


def is_transition(label: str | Column = "css_label") -> Column:
    """True for transition-button labels, ignoring case; null labels never match."""
    pattern = "(?i)" + "|".join(TRANSITION_MARKERS)
    return F.coalesce(_col(label).rlike(pattern), F.lit(False))


def short_label(label: str | Column) -> Column:
    """The label from its first ``from`` or ``to`` onward; null when neither occurs."""
    col = _col(label)
    return F.when(col.rlike(SHORT_LABEL_PATTERN), F.regexp_extract(col, SHORT_LABEL_PATTERN, 0))


def millis_to_seconds(ms: str | Column) -> Column:
    """Milliseconds as seconds rounded to two decimals.

    Rounds the scaled binary value (seconds * 100) half up, so 40245 ms gives 40.24 s: the
    double nearest 40.245 lies just below it. Rounding the decimal text instead would give
    40.25.
    """
    scaled = _col(ms) / F.lit(1000.0) * F.lit(100.0)
    return F.round(scaled, 0) / F.lit(100.0)
