"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Every text becomes its set of distinct n-grams. Documents with the same set are one class, which
   takes part once, whatever the number of copies.
2. Classes that could be similar are brought together by band keys: each key hashes a few minima of
   the set under random orders. At the lowest similarity that links, two classes share none of
   their keys with a probability of about 1e-12; unrelated texts share none. What hangs together
   by keys forms a neighbourhood.
3. In each neighbourhood, the sets are stored in a prefix tree, their n-grams in one common order,
   frequent ones first. Walking the tree, the overlaps with all other sets are counted once for
   each shared path, and a branch ends where the n-grams that remain cannot link anything more.
   The similarity found there is exact. Large neighbourhoods are compared block by block.

The result has a row per document, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta
from tabletrail.llm.linking import Groups, block_pairs
from tabletrail.operators.components import connected_components
from tabletrail.session import save_and_reload

BANDS, MINIMA = 28, 3
BLOCK_ROWS = 2000
_ORDERS = np.random.default_rng(7).integers(0, 1 << 63, BANDS * MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.zeros(0, np.uint64)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text in rising order, and their number per text.

    A text with fewer than ``n`` words has its whole word sequence as its one n-gram.
    """
    data = ta.LOWER[data]
    starts, ends, before = ta.words(data, offsets)
    word = ta.slice_hashes(ta.prefix_hashes(data), starts, ends)
    grams = ta.window_hashes(word, n)
    sets = []
    for first, last in zip(before[:-1], before[1:]):
        if last - first >= n:
            own = np.sort(grams[first:last - n + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif last > first:
            sets.append(ta.window_hashes(word[first:last], last - first) + np.uint64(last - first))
        else:
            sets.append(_NONE)
    return (np.concatenate(sets) if sets else _NONE), np.array([len(s) for s in sets], np.int64)


def _class_hashes(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set; 0 for empty sets."""
    whole = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        heads = (np.cumsum(sizes) - sizes)[full]
        whole[full] = ta.mix(np.add.reduceat(ta.mix(grams), heads) + sizes[full].astype(np.uint64))
    return whole.view(np.int64)


def _signatures(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in ta.text_blocks(batches, "text"):
            grams, sizes = ngram_sets(data, offsets, n)
            full = np.flatnonzero(sizes)
            heads = (np.cumsum(sizes) - sizes)[full]
            keys = np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                for i, factor in enumerate(_ORDERS):
                    band = i // MINIMA
                    keys[:, band] = ta.mix(keys[:, band] + np.minimum.reduceat(grams * factor, heads) + np.uint64(i))
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index("doc_id")), pa.array(sizes),
                 pa.array(_class_hashes(grams, sizes), mask=sizes == 0),
                 ta.list_array(keys.reshape(-1).view(np.int64), np.where(sizes > 0, BANDS, 0))],
                names=["doc_id", "n_shingles", "class", "keys"])
    return run


def _from(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, one after the other."""
    heads = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - heads, lengths)


def prefix_tree_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set (its position) the positions of all sets with at least ``percent`` per cent
    Jaccard similarity, itself included."""
    sizes = np.array([len(s) for s in sets])
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    owner = np.repeat(np.arange(len(sets)), sizes)
    ranks = rank[inverse]
    holders = owner[np.argsort(ranks, kind="stable")]  # of each n-gram, one after the other
    length = np.bincount(ranks, minlength=len(values))
    start = np.cumsum(length) - length
    paths = [np.sort(p) for p in np.split(ranks, np.cumsum(sizes)[:-1])]
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())

    def shared(i: int, j: int) -> int:
        m = min(sizes[i], sizes[j])
        differs = np.flatnonzero(paths[i][:m] != paths[j][:m])
        return int(differs[0]) if len(differs) else int(m)

    def counted(overlap: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return overlap + np.bincount(holders[_from(start[tokens], length[tokens])], minlength=len(sets))

    nodes = [(0, np.zeros(len(sets), np.int64))]  # the branching points above the current set
    for k, i in enumerate(walk):
        while nodes[-1][0] > (shared(walk[k - 1], i) if k else 0):
            nodes.pop()
        turn = shared(i, walk[k + 1]) if k + 1 < len(walk) else 0
        depth, overlap = nodes[-1]
        if turn > depth:
            nodes.append((turn, counted(overlap, paths[i][depth:turn])))
            depth, overlap = nodes[-1]
        most = np.minimum(overlap + sizes[i] - depth, np.minimum(sizes, sizes[i]))
        possible = 100 * most >= percent * (sizes + sizes[i] - most)
        if possible.sum() > 1:
            overlap = counted(overlap, paths[i][depth:])
            possible &= 100 * overlap >= percent * (sizes + sizes[i] - overlap)
        yield i, np.flatnonzero(possible)


def _linked(n: int, percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        same = key[1].as_py() == key[2].as_py()
        kept: dict[int, tuple] = {}  # a doc_id may come with several texts: take the one of the class
        for rows, data, offsets in ta.text_blocks(table.to_batches(), "text"):
            grams, sizes = ngram_sets(data, offsets, n)
            own = _class_hashes(grams, sizes)
            for name, copies, block, found, grams_ in zip(*(rows[c].to_pylist() for c in ("class", "copies", "block")),
                                                          own, np.split(grams, np.cumsum(sizes)[:-1])):
                if name == found:
                    kept[name] = copies, block, grams_
        classes = np.array(list(kept), np.int64)
        copies, block = (np.array([x[i] for x in kept.values()], np.int64) for i in (0, 1))
        sets = [x[2] for x in kept.values()]
        groups, links = Groups(len(sets)), np.zeros(len(sets), np.int64)
        for i, found in prefix_tree_links(sets, percent):
            others = found[found != i] if same else found[block[found] != block[i]]
            links[i] = copies[others].sum()
            if len(others):
                groups.join(np.append(others, i))
        return pa.table({"class": classes, "joined": classes[groups.label], "links": links})
    return run


def ngram_jaccard_join(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (doc_id, text) whose word n-gram sets are at least ``percent`` per cent alike.

    Words are split at ASCII white space, letters A to Z in lower case. One row per input row:
    doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable by links, itself
    included) and n_links (documents linked directly). Rows without text or words link with
    nothing, as do rows without a doc_id, whose component_id is null. Repeated rows are linked
    like any two equal documents.
    """
    rows = ta.in_small_batches(docs).select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = save_and_reload(rows.select("doc_id", "text").mapInArrow(
        _signatures(n), f"doc_id {kind}, n_shingles bigint, class bigint, keys array<bigint>"), "ngram-keys")
    classes = (signed.filter("class is not null and doc_id is not null").groupBy("class")
               .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")))
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("class").alias("lowest"), F.max("class").alias("highest")).filter("lowest < highest")
    near = connected_components(keyed.join(shared, "key").select("class", "lowest"), "class", "lowest")

    members = near.select(F.col("node").alias("class"), F.col("component").alias("near")).join(
        classes.drop("keys"), "class")
    blocks = block_pairs(members, ["near"], "class", BLOCK_ROWS)
    found = (blocks.join(rows.withColumnRenamed("doc_id", "first_id"), "first_id")
             .select("near", "block_a", "block_b", "block", "class", "copies", "text")
             .groupBy("near", "block_a", "block_b")
             .applyInArrow(_linked(n, percent), "class bigint, joined bigint, links bigint"))
    found = save_and_reload(found, "ngram-links")
    joined = connected_components(found, "class", "joined").withColumnRenamed("node", "class")
    smallest = (joined.join(classes.select("class", "first_id"), "class").groupBy("component")
                .agg(F.min("first_id").alias("component_id")))
    linked = (found.groupBy("class").agg(F.sum("links").alias("links"))
              .join(joined.join(smallest, "component").select("class", "component_id"), "class", "left"))
    result = classes.select("class", "first_id", "copies").join(linked, "class", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return signed.drop("keys").join(result, "class", "left").select(
        "doc_id", "n_shingles", F.when(known, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).alias("n_links"))
