"""Click paths and the ordered rule table that names clicked UI elements.

A rule is an optional page test and an optional text test on the text
``URI || "||" || CSS_PATH``; the first rule (lowest ``rule_no``) whose tests both hold names
the click. The rule table is configuration, a few dozen rows, so it is read once on the
driver (with a hard size check) and compiled into one ``CASE WHEN`` expression that runs
inside generated code on every executor: no join, no shuffle, no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.schemas import CLICK_PIECES

PATH_SEPARATOR = "||"
# Selector parts a text test can look at: the whole text, after the last '>' and after the last 'div#'.
PART_DELIMITERS = {"last": ">", "id": "div#"}
# A rule table larger than this is not configuration; refuse to compile it into an expression.
MAX_RULES = 2000


@dataclass(frozen=True)
class ClickRule:
    rule_no: int
    page_test: str | None
    page_value: str | None
    text_part: str | None
    text_test: str | None
    text_value: str | None
    label: str


def load_click_rules(rules: DataFrame) -> list[ClickRule]:
    """Read the rule table in rule order, refusing tables beyond ``MAX_RULES`` rows."""
    rows = (rules.select("rule_no", "page_test", "page_value", "text_part", "text_test",
                         "text_value", "label")
            .filter(F.col("rule_no").isNotNull())
            .orderBy("rule_no").limit(MAX_RULES + 1).collect())
    if len(rows) > MAX_RULES:
        raise ValueError(f"click rule table has more than {MAX_RULES} rules")
    return [ClickRule(int(r.rule_no), r.page_test, r.page_value, r.text_part, r.text_test,
                      r.text_value, r.label) for r in rows]


def click_path(pieces: Sequence[str] = CLICK_PIECES) -> Column:
    """The selector pieces concatenated in order; missing pieces count as empty."""
    return F.concat_ws("", *[F.col(p) for p in pieces])


def qualified_path(event_name: Column, uri: Column, path: Column) -> Column:
    """On ``Click`` events the path is prefixed with the page name and ``||``."""
    return F.when(event_name == "Click", F.concat(uri, F.lit(PATH_SEPARATOR), path)).otherwise(path)


def selector_part(text: Column, part: str | None) -> Column:
    """The part of the text a rule looks at; the whole text when the delimiter is absent."""
    if part is None or part == "path":
        return text
    if part not in PART_DELIMITERS:
        raise ValueError(f"unknown text part {part!r}")
    return F.substring_index(text, PART_DELIMITERS[part], -1)


def _test(kind: str | None, value: str | None, target: Column) -> Column | None:
    if kind is None:
        return None
    if value is None:
        # A test against a missing value is unknown, as in SQL, so the rule never holds.
        return F.lit(None).cast("boolean")
    if kind == "starts":
        return target.startswith(value)
    if kind == "contains":
        return target.contains(value)
    if kind == "regex":
        return target.rlike(value)
    raise ValueError(f"unknown rule test {kind!r}")


def rule_holds(rule: ClickRule, text: Column, parts: dict[str, Column] | None = None) -> Column:
    """Whether both of a rule's tests hold on the text (a missing test always holds)."""
    parts = parts or {}
    page = _test(rule.page_test, rule.page_value, text)
    part = rule.text_part or "path"
    target = parts.get(part) if part in parts else selector_part(text, part)
    body = _test(rule.text_test, rule.text_value, target)
    tests = [t for t in (page, body) if t is not None]
    if not tests:
        return F.lit(True)
    cond = tests[0]
    for t in tests[1:]:
        cond = cond & t
    return cond


def part_columns(text: Column) -> dict[str, Column]:
    return {"path": text, **{k: selector_part(text, k) for k in PART_DELIMITERS}}


def matching_rule(text: Column, rules: Sequence[ClickRule], parts: dict[str, Column] | None = None) -> Column:
    """The number of the first rule that holds on the text, else null."""
    parts = parts or part_columns(text)
    expr = None
    for rule in rules:
        cond = F.coalesce(rule_holds(rule, text, parts), F.lit(False))
        expr = (F.when(cond, F.lit(rule.rule_no)) if expr is None
                else expr.when(cond, F.lit(rule.rule_no)))
    return F.lit(None).cast("int") if expr is None else expr


def rule_label(rule_no: Column, rules: Sequence[ClickRule], fallback: Column) -> Column:
    """The label of the given rule number; ``fallback`` when it is null."""
    if not rules:
        return fallback
    mapping = F.create_map(*[x for r in rules for x in (F.lit(r.rule_no), F.lit(r.label))])
    return F.when(rule_no.isNull(), fallback).otherwise(F.element_at(mapping, rule_no))
