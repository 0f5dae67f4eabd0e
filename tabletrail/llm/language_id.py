"""Language identification with one filter that answers for all languages at once.

Each language has a Bloom filter of the byte n-grams typical of it. The filters are laid side by
side, bit by bit: one look-up returns a mask of all languages that contain an n-gram. Per text, the
hits of each language are counted and lowered by the hits that its filter's fill makes likely by
chance; the language with most left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta
from tabletrail.session import save_and_reload

GRAM = 4  # bytes
PROBES = 2
FILTER_BITS = 20
WORD = 64  # languages in a mask
#: A model is fitted on about this many documents of each language at most, and keeps this many n-grams
#: a language.
FIT_DOCUMENTS = 20_000
GRAMS_PER_LANGUAGE = 50_000
HASHES = 1 << 40
#: Text looked at in one go; the arrays made from it take some fifty times as much memory.
BLOCK_BYTES = 1 << 18


@dataclass
class LanguageFilters:
    languages: list[str]
    masks: list[np.ndarray]  # for each 64 languages: bit i of entry h says that the i-th may contain an n-gram that hashes to h
    chance: np.ndarray  # share of foreign n-grams that each language's filter lets through
    usual: np.ndarray  # share of the n-grams of each language's own texts that its filter was given


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams inside each text, letters A to Z in lower case, and how many precede each text."""
    wide = ta.LOWER[data].astype(np.uint32)
    n = max(len(wide) - GRAM + 1, 0)
    grams = np.zeros(n, np.uint32)
    for i in range(GRAM):
        grams |= wide[i:i + n] << np.uint32(8 * i)
    crossing = (offsets[1:-1, None] - np.arange(1, GRAM)).ravel()
    inside = np.ones(n, bool)
    inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    before = np.concatenate(([0], np.cumsum(inside)))
    return grams[inside], before[np.minimum(offsets, n)]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = ta.mix(grams.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(FILTER_BITS * i)) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            for i in range(PROBES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in ta.text_blocks(batches, "text", BLOCK_BYTES):
        grams, before = _grams(data, offsets)
        names = rows.column(rows.schema.get_field_index("lang")).to_numpy(zero_copy_only=False)
        languages, numbers = np.unique(names, return_inverse=True)
        of = np.repeat(numbers.astype(np.int32), np.diff(before))
        for i, lang in enumerate(languages):
            own = np.sort(grams[of == i])
            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1]))[:len(own)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(heads), pa.string()), pa.array(own[heads].astype(np.int64)),
                 pa.array(np.diff(np.append(heads, len(own))))], names=["lang", "gram", "n"])


def fit_language_filters(labelled: DataFrame, max_documents: int = FIT_DOCUMENTS) -> LanguageFilters:
    """Learn the filters from documents (text, lang) whose language is known.

    At most about ``max_documents`` rows of each language are read, chosen evenly by a hash of the
    text, so a language is learnt equally well however large the others are; rows without a text or
    language don't count. An n-gram is typical of a language if its share among the
    language's n-grams is at least half of that in any other.
    """
    known = ta.in_small_batches(labelled).select("text", "lang").filter("text is not null and lang is not null")
    large = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > max_documents).collect()
    below = F.lit(HASHES)
    for r in large:
        below = F.when(F.col("lang") == r["lang"], F.lit(max_documents * HASHES // r["n"])).otherwise(below)
    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(HASHES)) < below)
    counts = save_and_reload(chosen.mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
                             .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    usual = np.zeros(len(languages))
    masks = [np.zeros(1 << FILTER_BITS, np.uint8 if len(languages) <= 8 else np.uint64) for _ in range(0, len(languages), WORD)]
    if languages:
        sizes = counts.sparkSession.createDataFrame([(lang, i, totals[lang]) for i, lang in enumerate(languages)], "lang string, number int, total bigint")
        rates = counts.join(sizes, "lang").withColumn("rate", F.col("n") / F.col("total"))
        best = rates.groupBy("gram").agg(F.max("rate").alias("best"))
        place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("rate"), "gram"))
        typical = (rates.join(best, "gram").filter("2 * rate >= best and n >= 2").withColumn("place", place)
                   .filter(F.col("place") <= GRAMS_PER_LANGUAGE).select("number", "gram", "rate").toPandas())
        for i, top in typical.groupby("number"):
            usual[i] = top["rate"].sum()
            mask = masks[i // WORD]
            for slot in _slots(top["gram"].to_numpy(np.uint32)):
                mask[slot] |= mask.dtype.type(1 << i % WORD)
    fill = np.array([_has(masks[i // WORD], i).mean() for i in range(len(languages))])
    return LanguageFilters(languages, masks, fill ** PROBES, usual)


def _has(found: np.ndarray, language: int) -> np.ndarray:
    """0 or 1 for each mask: its bit of a language."""
    return found >> found.dtype.type(language % WORD) & found.dtype.type(1)


def _predict(model: LanguageFilters):
    names = np.array([*model.languages, "und"], object)

    def judge(data: np.ndarray, offsets: np.ndarray, lettered: np.ndarray) -> list[np.ndarray]:
        grams, before = _grams(data, offsets)
        n, slots = np.diff(before), _slots(grams)
        left = np.zeros((len(n), max(len(model.languages), 1)))
        for i, chance in enumerate(model.chance):
            if i % WORD == 0:
                found = np.bitwise_and.reduce([model.masks[i // WORD][s] for s in slots])
            hits = np.concatenate(([0], np.cumsum(_has(found, i), dtype=np.int64)))
            left[:, i] = np.maximum((np.diff(hits[before]) - n * chance) / (1 - min(chance, 0.99)), 0)
        best = np.where(lettered & (len(model.languages) > 0), left.argmax(axis=1), len(names) - 1)
        score = np.where(lettered, left.max(axis=1) / np.maximum(left.sum(axis=1), 1e-9), 0.0)
        usual = np.append(model.usual, 0.0)[best] * n
        fit = np.where(usual > 0, left.max(axis=1) / np.maximum(usual, 1e-9), 0.0)
        return [best, np.minimum(score, 1.0), np.minimum(fit, 1.0)]

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict(text: pa.Array, has_letter: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([text, has_letter], names=["text", "has_letter"])
        found = [judge(data, offsets, some.column(1).to_numpy(zero_copy_only=False))
                 for some, data, offsets in ta.text_blocks([rows], "text", BLOCK_BYTES)]
        best, score, fit = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(fit)], names=["lang_pred", "score", "fit"])
    return predict


def identify_language(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add lang_pred, score and fit (0 to 1) to ``docs``, judging by ``text`` alone.

    ``score`` is the language's share of the evidence for all languages, so it falls with each one
    added. ``fit`` is the share of the text's n-grams that are typical of the language, measured by
    what its own texts have; other languages hardly matter to it. lang_pred is ``und`` with 0 for both
    if a text is null or has no letter. Among equals, the language first in the alphabet wins.
    Columns of these three names are replaced.
    """
    rest = ta.in_small_batches(docs).drop("lang_pred", "score", "fit")
    found = _predict(model)("text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rest.withColumn("__language", found).select(*rest.columns, "__language.*")
