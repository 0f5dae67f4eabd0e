"""Finding and masking secrets in texts, with built-in SQL functions alone.

Three rules name known forms: a password or key that is assigned a value, a cloud access key, and a
long run of hexadecimal digits. The fourth finds what has no known form: it slides a window over
every long unbroken string and takes the Shannon entropy of the characters in it. The sum behind the
entropy changes by two characters a step, so each step costs two counts. How much entropy is
suspicious depends on the characters a string is made of. What an allow-list names, such as UUIDs, is
cut out first, and each part that is left is judged by itself.

Spans count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_LENGTH = 12
# A run of one character class is matched whole, so asking for the length within the pattern finds
# the same matches as dropping short ones later.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"

WINDOW = 20
PIECE = 100  # windows judged together
BLOCK = 256  # elements of an array that are combined together
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: The first class whose pattern matches a whole part of a candidate gives the entropy, in bits a character, from
#: which a window is a secret. Strings of letters only are words, however long.
CLASSES = (
    (r"[A-Za-z_=-]+|[0-9_=-]+", None),
    (r"[0-9A-Fa-f]+", 3.0),
    (r"[A-Za-z0-9]+", 3.6),
    (r".*", 3.8),
)
#: Parts of a candidate that are no secrets: UUIDs, dates, samples, one character over and over, paths
#: of words. They clear nothing but themselves.
ALLOWED = "|".join((
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"(?i:example|sample|placeholder|redacted)",
    r"(?<same>.)\k<same>{5,}",
    r"(?<![A-Za-z0-9])(?:[A-Za-z]+[/_-]){2,}",
))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out only once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each element, all up to it combined. Blocks are combined first, so that long arrays take little longer."""
    def all_of(some: Column) -> Column:
        return F.reduce(some, F.lit(start), lambda a, b: combine(a, b))

    def within(v: Column, i: Column) -> Column:
        return all_of(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1))

    def from_blocks(v: Column) -> Column:
        numbers = F.sequence(F.lit(0), ((F.size(v) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda b: all_of(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        before = _let(blocks, lambda all_: F.transform(all_, lambda _, b: all_of(F.slice(all_, F.lit(1), b))))
        return _let(before, lambda done: F.transform(v, lambda _, i: combine(done[(i / BLOCK).cast("int")], within(v, i))))
    return _let(values, lambda v: F.when(F.size(v) > 0, from_blocks(v)).otherwise(v))


def _spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """All matches, left to right, as (start, kind_no, end, value).

    The lengths of the matches and of the text between them add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    # The text after the last match has no match beside it.
    parts = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value")), F.lit(1), F.size(found))

    def placed(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["match"])), lambda a, b: a + b)
        return F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.length(p["match"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"), p["value"].alias("value")))
    none = F.expr("cast(array() as array<struct<start int, kind_no int, end int, value string>>)")
    return F.when(text.rlike(pattern), _let(parts, placed)).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy of ``window`` consecutive characters, in bits; 0 if there are fewer.

    A long string is judged in pieces that overlap, so the time taken grows with its length alone.
    """
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.coalesce(F.array_max(F.transform(pieces, lambda piece: _piece_entropy(piece, window))), F.lit(0.0))


def _piece_entropy(value: Column, window: int) -> Column:
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def count(char: Column, within: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def step(acc: Column, i: Column) -> Column:
        new = F.substring(value, i, F.lit(1))
        # What both windows share lies between the character that leaves and the one that enters.
        shared = F.substring(value, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        old = F.when(i > window, F.substring(value, i - window, F.lit(1)))
        entering, leaving = count(new, shared), F.when(old.isNotNull(), count(old, shared)).otherwise(0)
        total = (acc["total"] + weight(entering + 1) - weight(entering)
                 - F.when(old.isNotNull(), weight(leaving + 1) - weight(leaving)).otherwise(0.0))
        entropy = F.when(i >= window, F.log2(F.lit(window)) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(acc["best"], entropy).alias("best"))
    zero = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.when(F.length(value) >= window, F.aggregate(F.sequence(F.lit(1), F.length(value)), zero, step)["best"]).otherwise(0.0)


def _suspicious(value: Column) -> Column:
    def judged(part: Column) -> Column:
        least = F.lit(None).cast("double")
        for pattern, bits in reversed(CLASSES):
            least = F.when(part.rlike(f"^({pattern})$"), F.lit(bits).cast("double")).otherwise(least)
        return F.when(least.isNull() | (F.length(part) < WINDOW), False).otherwise(window_entropy(part) >= least)
    return F.exists(F.split(value, ALLOWED, -1), judged)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``secrets`` to ``docs``: arrays of (start, kind_no, end) in rising order.

    ``base`` has the matches of the three known forms, ``secrets`` also the strings found by their
    entropy, unless they overlap one of the others. ``kind_no`` counts within ``KINDS``. A null
    text has none. Columns of these two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= ASSIGNED_LENGTH)
    base = F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    unknown = F.filter(_spans(text, CANDIDATE, "entropy"), lambda s: _suspicious(s["value"]))

    def without_value(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind_no", "end")])))
    return (docs.drop("base", "secrets").withColumn("base", without_value(base))
            .withColumn("secrets", _let(without_value(F.concat("base", without_value(unknown))), _clear_of_known)))


def _clear_of_known(spans: Column) -> Column:
    """Sorted spans without those found by entropy that overlap one of a known form."""
    entropy, far = KINDS.index("entropy"), (1 << 31) - 1
    reach = _running(F.transform(spans, lambda s: F.when(s["kind_no"] == entropy, 0).otherwise(s["end"])), F.greatest)
    starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind_no"] == entropy, far).otherwise(s["start"]))
    following = F.reverse(_running(starts, F.least, far))
    marked = F.arrays_zip(spans.alias("span"), reach.alias("reach"), following.alias("following"))
    kept = F.filter(marked, lambda m: (m["span"]["kind_no"] != entropy) | ((m["reach"] <= m["span"]["start"]) & (m["following"] >= m["span"]["end"])))
    return F.transform(kept, lambda m: m["span"])


def spans_text(spans: str) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', {names}[s.kind_no], s.start, s.end)), ',')")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_assign, n_access, n_hex, base_sha256 (of the known forms' spans
    as text) and spans (all of them as text)."""
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind_no = {i})) as bigint)").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS[:3])]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("secrets").alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; the rest of each text stays."""
    def gaps(spans: Column) -> Column:
        # Spans that overlap are masked as one: a span counts only for what lies after all before it.
        reach = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["end"]), F.greatest))
        ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.lit((1 << 31) - 1)))
        return F.filter(F.arrays_zip(reach.alias("a"), ends.alias("b")), lambda g: g["b"] >= g["a"])
    # The documents travel as one value, so that their columns can have any names.
    found = find_secrets(docs.select(F.struct("*").alias("row"), "text")).withColumn("gaps", _let(F.col("secrets"), gaps))
    masked = F.array_join(F.transform("gaps", lambda g: F.substring("text", g["a"] + 1, g["b"] - g["a"])), mask)
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
