"""Removing passages that stand in more than one document, sentence by sentence.

From every sentence on, a run of several consecutive sentences is hashed: two, or as many more as it
takes to reach a least number of words, so that runs of short phrases don't match by chance. Runs are
counted over the whole corpus. Wherever a run has been seen before, all its sentences go; its first
occurrence, by doc_id and position, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta

SENTENCES, WORDS = 2, 15
#: One word in so many, told by its hash, ends a sentence too. A copied passage can begin and end in the
#: middle of long sentences; these cuts fall at the same words in every copy.
CUT_EVERY = 10
_END = np.zeros(256, bool)
_END[list(b".!?|")] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text_arrays.words``, with every character of Chinese, Japanese, Thai and Lao as a word of its own,
    since these are written without spaces."""
    starts, ends, before = ta.words(data, offsets)
    after = np.append(data[1:], 0)
    alone = np.flatnonzero(((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB)))
    if not len(alone):
        return starts, ends, before
    # What follows such a character within a word starts another one.
    following = np.setdiff1d(alone + 3, ends)
    starts = np.union1d(starts, np.concatenate((alone, following)))
    ends = np.minimum(np.append(starts[1:], len(data)), ends[np.searchsorted(ends, starts, "right")])
    return starts, ends, np.searchsorted(starts, offsets)


def _ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word ends with a mark that ends a sentence, ASCII or full-width."""
    last, middle, first = (data[np.maximum(ends - i, 0)] for i in (1, 2, 3))
    wide = ((first == 0xE3) & (middle == 0x80) & (last == 0x82)) | ((first == 0xEF) & (middle == 0xBC) & ((last == 0x81) | (last == 0x9F)))
    return _END[last] | wide


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word starts and hashes, the first word of every sentence, and how many sentences precede each
    text.

    A sentence ends with a word that ends in a full stop, an exclamation or question mark or a bar,
    with its line, and with its text (or a full-width mark); long ones are cut further, see ``CUT_EVERY``.
    """
    data = ta.LOWER[data]
    starts, ends, before = _words(data, offsets)
    words = ta.slice_hashes(ta.prefix_hashes(data), starts, ends)
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
    opens = np.ones(len(starts), bool)
    opens[1:] = _ends_sentence(data, ends[:-1]) | (lines[starts[1:]] > lines[ends[:-1]]) | (words[:-1] % np.uint64(CUT_EVERY) == 0)
    opens[before[:-1][before[:-1] < len(starts)]] = True
    heads = np.flatnonzero(opens)
    return starts, words, heads, np.searchsorted(heads, before)


def sentence_runs(data: np.ndarray, offsets: np.ndarray, least_sentences: int, least_words: int):
    """For each run of sentences: its first sentence, its length and its hash; and how many sentences
    precede each text.

    A run starts with every sentence that enough text follows; one more takes in the end of each text.
    """
    starts, words, heads, before = sentences(data, offsets)
    prefix = ta.running_hashes(words)
    bounds = np.append(heads, len(starts))
    own, end = np.arange(len(heads)), np.repeat(before[1:], np.diff(before))
    # The run ends with the first sentence that completes both the sentences and the words.
    last = np.maximum(own + least_sentences, np.searchsorted(bounds, heads + least_words))
    whole = last <= end
    tail = np.flatnonzero(whole[:-1] & ~whole[1:] & (end[:-1] == end[1:]))
    first, last = np.concatenate((own[whole], tail)), np.concatenate((last[whole], end[tail]))
    return first, last - first, ta.slice_hashes(prefix, heads[first], bounds[last]), before


def _hash_runs(least_sentences: int, least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text"):
            first, size, hashes, before = sentence_runs(data, offsets, least_sentences, least_words)
            text = np.searchsorted(before, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array((first - before[text]).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(hashes.view(np.int64))], names=["doc_id", "at", "n", "run"])
    return run


def _cut(kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text"):
            starts, _, heads, before = sentences(data, offsets)
            raw, texts, removed, words = data.tobytes(), [], [], []
            bounds = np.append(heads, len(starts))
            found = rows.column(rows.schema.get_field_index("__runs")).to_pylist()
            null = rows.column(rows.schema.get_field_index("text")).is_null().to_pylist()
            for i, runs in enumerate(found):
                gone = np.zeros(before[i + 1] - before[i], bool)
                for r in runs or []:
                    gone[r["at"]:r["at"] + r["n"]] = True
                own = before[i] + np.arange(len(gone))
                a = starts[heads[own]]
                b = np.append(a[1:], offsets[i + 1])
                keep = [raw[offsets[i]:a[0]] if len(a) else raw[offsets[i]:offsets[i + 1]]]
                keep += [raw[x:y] for x, y in zip(a[~gone].tolist(), b[~gone].tolist())]
                texts.append(None if null[i] else b"".join(keep).decode("utf-8"))
                removed.append(int(gone.sum()))
                words.append(int((bounds[own + 1] - bounds[own])[gone].sum()))
            columns = {c: rows.column(rows.schema.get_field_index(c)) for c in kept}
            columns["text"] = pa.array(texts, pa.string())
            sizes = {"n_sentences": np.diff(before), "n_removed": removed, "n_words_removed": words}
            yield pa.RecordBatch.from_arrays([*columns.values(), *(pa.array(v, pa.int64()) for v in sizes.values())], names=[*kept, *sizes])
    return run


def remove_repeated_sentences(docs: DataFrame, least_sentences: int = SENTENCES, least_words: int = WORDS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the sentences covered by a run that occurred before.

    Letter case and white space make no difference. One row per input row, with ``text`` cut and
    n_sentences, n_removed (sentences) and n_words_removed added or replaced. Texts without a run, and
    null texts, stay as they are, as do rows without a doc_id, which have no place in the order. Rows
    that share a doc_id must share its text; they stand for one document.
    """
    rest = docs.drop("n_sentences", "n_removed", "n_words_removed")
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = docs.select("doc_id", "text").filter("doc_id is not null").mapInArrow(
        _hash_runs(least_sentences, least_words), f"doc_id {kind}, at int, n int, run bigint")
    place = F.struct("doc_id", "at")
    repeated = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
    later = runs.join(repeated.select("run", "first"), "run").filter(place != F.col("first"))
    per_text = later.groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("__runs"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.join(per_text, "doc_id", "left").select(*rest.columns, "__runs").mapInArrow(
        _cut(rest.columns), f"{schema}, n_sentences bigint, n_removed bigint, n_words_removed bigint")
