"""Preparing event facts for the behaviour analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.functions.labels import collapse_label
from tabletrail.functions.pages import payment_uri
from tabletrail.operators.audience import keep_known_members, keep_started_visitors


def unify_payment_pages(facts: DataFrame) -> DataFrame:
    """Page names starting with ``?`` or ``payment`` become ``payment/approval``."""
    return facts.withColumn("uri", payment_uri("uri"))


def unify_login_labels(facts: DataFrame) -> DataFrame:
    """Labels containing ``callback`` or ``token`` collapse to that word."""
    return facts.withColumn("css_label", collapse_label("css_label"))


def apply_modifiers(df: DataFrame, *modifiers: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply DataFrame -> DataFrame steps in order (each stays part of one lazy plan)."""
    for step in modifiers:
        df = df.transform(step)
    return df


DEFAULT_MODIFIERS: Sequence[Callable[[DataFrame], DataFrame]] = (unify_payment_pages, unify_login_labels)


def prepare_analysis_events(facts: DataFrame, require_started: bool = True,
                            modifiers: Sequence[Callable[[DataFrame], DataFrame]] = DEFAULT_MODIFIERS) -> DataFrame:
    """Known members only; then (optionally) only visitors who scanned a QR code; then the
    page and label clean-ups. Row multiplicity is kept."""
    kept = keep_known_members(facts)
    if require_started:
        kept = keep_started_visitors(kept)
    return apply_modifiers(kept, *modifiers)
