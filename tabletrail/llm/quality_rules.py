"""Rules on the form of a text, with thresholds that follow the text's language and source.

Counts of words, symbols, repeated lines and repeated phrases are taken from every whole text. What
is unusual differs between a forum and a statute book, so the limits are not fixed: quantile
sketches of each measure are built per language and source, where the data lie, and merged. A
document fails when a measure lies far above what its own group shows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta
from tabletrail.session import save_and_reload

PHRASE = 3
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Measures of which a document may have too much, as SQL over the counts.
MEASURES = {
    "symbol_share": "n_symbols / n_words",
    "line_repeats": "n_dup_lines / n_lines",
    "phrase_repeats": "n_repeat_words / n_words",
    "word_length": "word_chars / n_words / 20",
}
#: A measure may exceed its group's median by SPREADS times the distance from the median to the upper
#: quartile, and by SLACK, so that groups without any spread don't fail their clean texts. Bad texts
#: don't move these two quantiles much unless they are many; for a source that has many, the distance
#: is at most that of its whole language.
SPREADS, SLACK = 8.0, 0.15
#: With so many documents, a group's own quantiles weigh as much as those of its whole language.
HALF_TRUSTED = 100


def _per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def _repeats(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Positions of the keys that occur again (with their first occurrence, or without)."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    if first_too:
        again[order[:-1][same]] = True
    return np.flatnonzero(again)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in ta.text_blocks(batches, "text"):
        n = len(offsets) - 1
        starts, ends, before = ta.words(data, offsets)
        hashes = ta.prefix_hashes(data)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        chars = np.concatenate(([0], np.cumsum(heads[ends] - heads[starts])))
        text_key = ta.mix(np.arange(1, n + 1, dtype=np.uint64))

        breaks = np.flatnonzero(data == 0x0A)
        line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
        line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
        line_text = np.searchsorted(offsets[1:], line_starts, "right")
        # A line that starts where its text ends (after a last \n) belongs to that text, but is empty.
        worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
        lines = ta.slice_hashes(hashes, line_starts, line_ends)
        repeated = line_text[_repeats(ta.mix(lines + text_key[line_text]), False)]

        word_text = np.repeat(np.arange(n), np.diff(before))
        phrases = ta.window_hashes(ta.slice_hashes(hashes, starts, ends), PHRASE)
        whole = np.flatnonzero(word_text[:len(phrases)] == word_text[PHRASE - 1:]) if len(phrases) else np.zeros(0, int)
        covered = np.zeros(len(starts), bool)
        found = whole[_repeats(ta.mix(phrases[whole] + text_key[word_text[whole]]), True)]
        for i in range(PHRASE):
            covered[found + i] = True
        counts = {
            "n_words": np.diff(before), "word_chars": np.diff(chars[before]),
            "n_symbols": _per_text(np.flatnonzero(_SYMBOL[data]), offsets),
            "n_dup_lines": np.bincount(repeated, minlength=n),
            "n_repeat_words": np.bincount(word_text[covered], minlength=n),
            "n_lines": np.bincount(line_text, minlength=n),
        }
        yield pa.RecordBatch.from_arrays(
            [rows.column(rows.schema.get_field_index(c)) for c in ("doc_id", "lang", "source")]
            + [pa.array(v.astype(np.int64)) for v in counts.values()], names=["doc_id", "lang", "source", *counts])


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts behind the rules for each document (doc_id, text, lang, source).

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with a word that equal
    an earlier one); n_repeat_words (words in three-word phrases that occur twice or more in the
    text, the first included); n_lines (lines with a word). A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text").mapInArrow(
        _counts, f"doc_id {kind}, lang string, source string, n_words bigint, word_chars bigint, n_symbols bigint, "
                 "n_dup_lines bigint, n_repeat_words bigint, n_lines bigint")


def _limits(measured: DataFrame) -> DataFrame:
    """The limit of each measure for every language and source, nulls being values of their own."""
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES])
    languages = groups.groupBy("lang").agg(*[F.collect_list(m).alias(m) for m in MEASURES]).select(
        F.col("lang").alias("of_lang"),
        *[F.expr(f"aggregate(slice({m}, 2, size({m})), {m}[0], (a, b) -> kll_sketch_merge_double(a, b))").alias(f"all_{m}")
          for m in MEASURES])
    merged = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang")))

    def quantiles(sketch: str):
        return F.expr(f"kll_sketch_get_quantile_double({sketch}, array(0.5D, 0.75D))")
    out = merged
    for m in MEASURES:
        # The more documents a group has, the more it is judged by itself.
        out = (out.withColumn("own", F.col("docs") / (F.col("docs") + HALF_TRUSTED))
               .withColumn("own_at", quantiles(m)).withColumn("all_at", quantiles(f"all_{m}"))
               .withColumn("at", F.zip_with("own_at", "all_at", lambda x, y: F.col("own") * x + (1 - F.col("own")) * y))
               .withColumn(f"most_{m}", F.col("at")[0] + SPREADS * F.least(
                   F.col("at")[1] - F.col("at")[0], F.col("all_at")[1] - F.col("all_at")[0]) + SLACK))
    return out.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *[f"most_{m}" for m in MEASURES])


def apply_quality_rules(docs: DataFrame, least_words: int = 50, most_repeat_percent: int = 50) -> DataFrame:
    """Judge every document (doc_id, text, lang, source): its counts, base_failed and kept.

    base_failed holds for texts with fewer than ``least_words`` words or more than
    ``most_repeat_percent`` per cent of them in repeated phrases. The other documents set the limits
    of their language and source and are kept unless a measure exceeds its limit. One row per input
    row; a null language or source is a group of its own, and repeated rows get equal verdicts.
    """
    counts = save_and_reload(text_counts(docs), "text-counts").withColumn(
        "base_failed", (F.col("n_words") < least_words)
        | (100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words")))
    measured = counts.withColumns({m: F.expr(f"if(n_words = 0, 0D, cast({sql} as double))") for m, sql in MEASURES.items()})
    # Sketches may choose at random, so the limits are fixed before they are used.
    limits = save_and_reload(_limits(measured.filter(~F.col("base_failed"))), "quality-limits")
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    return judged.select(*counts.columns, (~F.col("base_failed") & within).alias("kept"))
