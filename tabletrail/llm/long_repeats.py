"""Removing every byte that belongs to a long string which occurs more than once.

A suffix array of the whole corpus would show all repeats, at eight bytes or more per byte of text.
Two observations make it small. In any window of ``length`` bytes, the 32 bytes with the lowest hash
are the same wherever the window occurs: only suffixes that start at such an anchor need an entry,
about one in 200. And an entry need only be compared over the windows that chose its anchor.

The index is a family of such arrays. Each batch of documents gets an array of its own, ordered by
the hash of the suffixes' first bytes so that equal ones stand side by side. Two arrays of equal size
are merged into one of twice the size, as with the digits of a binary counter, so that an entry is
rewritten only as often as the logarithm of the number of batches.

Suffixes whose whole context is repeated are settled in the merge. Where contexts agree at the anchor
and differ further out, their windows are sorted to see exactly which ones occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta
from tabletrail.llm.linking import block_pairs
from tabletrail.session import save_and_reload

ANCHOR = 32
BATCHES = 4
#: Contexts compared in one task.
GROUP_CONTEXTS = 8000
#: Texts are indexed in blocks of about this size: each byte takes some ten numbers while they are.
BLOCK_BYTES = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def _runs(starts: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of ``starts``, a new run beginning where ``breaks`` holds."""
    at = np.flatnonzero(np.concatenate(([True], breaks))[:len(starts)])
    return starts[at], starts[np.append(at[1:], len(starts))[:len(at)] - 1]


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int):
    """For each anchor: first and last start of the windows that chose it, and the hashes of its first
    bytes and of the whole text that those windows cover."""
    n, reach = len(data), length - ANCHOR + 1
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    prefix = ta.prefix_hashes(data)
    at = np.arange(n - ANCHOR + 1)
    heads = ta.slice_hashes(prefix, at, at + ANCHOR)
    # The lowest hash wins; among equals, the last, so that copies of a window choose alike.
    order = (heads & ~_LOW) | (_LOW - at.astype(np.uint64))
    padded = np.concatenate((order, np.full(-len(order) % reach, ~np.uint64(0)))).reshape(-1, reach)
    so_far = np.minimum.accumulate(padded, axis=1).ravel()
    to_come = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    lowest = np.minimum(to_come[:count], so_far[reach - 1:reach - 1 + count])
    inside = np.ones(count, bool)
    for end in offsets[1:-1].tolist():
        inside[max(end - length + 1, 0):end] = False
    starts = np.flatnonzero(inside)
    chosen = (_LOW - (lowest[starts] & _LOW)).astype(np.int64)
    first, last = _runs(starts, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1))
    anchors = (_LOW - (lowest[first] & _LOW)).astype(np.int64)
    context = ta.slice_hashes(prefix, first, last + length)
    return first, last, heads[anchors], ta.mix(context + (last - first).astype(np.uint64))


def _entries(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text", BLOCK_BYTES):
            first, last, head, context = anchored_windows(data, offsets, length)
            text = np.searchsorted(offsets, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array(first - offsets[text]), pa.array(last - first + 1),
                 pa.array(head.view(np.int64)), pa.array(context.view(np.int64))],
                names=["doc_id", "first", "n", "head", "context"])
    return run


def _merged(arrays: list[DataFrame]) -> DataFrame:
    """One sorted array from several; entries with the same context become one with a count."""
    both = arrays[0]
    for other in arrays[1:]:
        both = both.unionByName(other)
    merged = both.groupBy("head", "context").agg(F.sum("copies").alias("copies"), F.min("place").alias("place"))
    return save_and_reload(merged.sortWithinPartitions("head", "context"), "suffixes")


def index_suffixes(entries: DataFrame, batches: int = BATCHES) -> DataFrame:
    """The merged array of all anchored suffixes: head, context, copies and the place of one of them.

    A batch that fills up several levels is merged with all of them at once, so that none in between
    is written.
    """
    family: list[tuple[int, DataFrame]] = []
    single = entries.select("head", "context", F.lit(1).cast("bigint").alias("copies"),
                            F.struct("doc_id", "first", "n").alias("place"))
    for i in range(batches):
        size, arrays = 1, [single.filter(F.pmod(F.xxhash64("place.doc_id"), F.lit(batches)) == i)]
        while family and family[-1][0] == size:
            arrays.append(family.pop()[1])
            size *= 2
        family.append((size, _merged(arrays)))
    return family[0][1] if len(family) == 1 else _merged([array for _, array in family])


def _cut_contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text", BLOCK_BYTES):
            numbers = ("head", "context", "copies", "block_a", "block_b")
            out: dict[str, list] = {c: [] for c in (*numbers, "body")}
            for i, places in enumerate(rows.column(1).to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]].tobytes()
                for p in places:
                    for c in numbers:
                        out[c].append(p[c])
                    out["body"].append(raw[p["first"]:p["first"] + p["n"] - 1 + length])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(out[c], pa.int64()) for c in numbers), pa.array(out["body"], pa.binary())],
                names=list(out))
    return run


def _repeated_windows(length: int):
    def run(table: pa.Table) -> pa.Table:
        bodies = table["body"].to_pylist()
        sizes = np.array([len(b) for b in bodies], np.int64)
        heads = np.cumsum(sizes) - sizes
        prefix = ta.prefix_hashes(np.frombuffer(b"".join(bodies), np.uint8))
        n = np.maximum(sizes - length + 1, 0)
        owner = np.repeat(np.arange(len(n)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = heads[owner] + within
        windows = ta.slice_hashes(prefix, at, at + length)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        # A context may be here twice, once for each block it was dealt to; it doesn't repeat itself.
        names = table["context"].to_numpy()
        same &= names[owner[order[1:]]] != names[owner[order[:-1]]]
        found = np.zeros(len(windows), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        found &= table["copies"].to_numpy()[owner] == 1  # the others are settled
        hits = np.flatnonzero(found)
        first, last = _runs(hits, (np.diff(hits) != 1) | (owner[hits[1:]] != owner[hits[:-1]]))
        return pa.table({"head": table["head"].to_numpy()[owner[first]], "context": names[owner[first]],
                         "skip": within[first], "m": last - first + 1})
    return run


def _removed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text", BLOCK_BYTES):
            kept, removed, spans = [], [], []
            for i, found in enumerate(rows.column(2).to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]].tobytes()
                parts, end, count = [], 0, 0
                for r in sorted(found or [], key=lambda r: r["first"]):
                    if r["first"] > end or not count:
                        parts.append(raw[end:r["first"]])
                        count += 1
                    end = max(end, r["first"] + r["n"] - 1 + length)
                parts.append(raw[end:])
                kept.append(b"".join(parts))
                removed.append(len(raw) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_long_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove from each text (doc_id, text) every byte covered by a ``length``-byte string that also
    starts anywhere else in the corpus, the same text included.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the bytes
    left, which may cut a character in two). All repeats are judged on the input, so no copy stays.
    A null text counts as empty. Rows without a doc_id are left as they are and not compared. Rows
    that share a doc_id must share its text; they are then treated as copies of each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    entries = save_and_reload(texts.mapInArrow(
        _entries(length), f"doc_id {kind}, first bigint, n bigint, head bigint, context bigint"), "anchors")
    index = index_suffixes(entries)

    # Contexts that share their anchor with a different one, and of which at least one isn't settled.
    mixed = index.groupBy("head").agg(F.count(F.lit(1)).alias("contexts"), F.min("copies").alias("least")).filter(
        "contexts > 1 and least = 1").select("head")
    unsure = save_and_reload(index.join(mixed, "head"), "unsure")
    # Blocks are dealt before the texts come in, while the rows are small.
    places = block_pairs(unsure, ["head"], "context", GROUP_CONTEXTS).groupBy("place.doc_id").agg(F.collect_list(F.struct(
        "place.first", "place.n", "head", "context", "copies", "block_a", "block_b")).alias("places"))
    bodies = texts.join(places, "doc_id").select("text", "places").mapInArrow(
        _cut_contexts(length), "head bigint, context bigint, copies bigint, block_a bigint, block_b bigint, body binary")
    groups = unsure.count() // GROUP_CONTEXTS + 1
    partly = (bodies.withColumn("group", F.pmod(F.xxhash64("head"), F.lit(groups)))
              .groupBy("group", "block_a", "block_b")
              .applyInArrow(_repeated_windows(length), "head bigint, context bigint, skip bigint, m bigint"))

    whole = index.filter("copies > 1").select("head", "context", F.lit(0).cast("bigint").alias("skip"), F.lit(None).cast("bigint").alias("m"))
    found = entries.join(whole.unionByName(partly), ["head", "context"]).select(
        "doc_id", F.struct((F.col("first") + F.col("skip")).alias("first"), F.coalesce("m", "n").alias("n")).alias("span"))
    spans = save_and_reload(found.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "repeats")
    no_id = docs.select("doc_id", "text").filter("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return texts.join(spans, "doc_id", "left").unionByName(no_id).mapInArrow(
        _removed(length), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
