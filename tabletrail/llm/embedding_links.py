"""Near-duplicate embeddings, found exactly by comparing coarse copies of the vectors first.

Each unit vector is rounded to 8-bit steps, and the length of what rounding took away is kept. A
block of vectors is multiplied with another in these small integers; with the two rounding errors,
the product bounds the true cosine from both sides. Only pairs whose bounds leave it open on which
side of the threshold they lie are computed again in double precision, so no pair is lost and none
is let in wrongly.

Equal vectors of a label count as one with a number of copies. A label's vectors are dealt into
blocks, and each pair of blocks is one small task: the work of a label grows with the square of its
different vectors, which any exact comparison of all of them shares, but no task does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm.linking import Groups, block_pairs
from tabletrail.operators.components import connected_components
from tabletrail.session import save_and_reload

BLOCK_ROWS = 2048
TILE = 256
STEPS = 127


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit steps of each unit vector, the size of a step, and the length of the rounding error."""
    step = np.abs(units).max(axis=1) / STEPS
    small = np.rint(units / step[:, None]).astype(np.int8)
    error = np.linalg.norm(units - small * step[:, None], axis=1)
    return small, step, error + 1e-12


def cosine_links(vectors: np.ndarray, others: np.ndarray, threshold: float):
    """For runs of rows of ``vectors``: (first row, matrix of which ``others`` reach ``threshold``)."""
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (vectors, others))
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Products of 8-bit steps stay below 2**24 for up to 1,040 dimensions and exact in 32 bits there.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    qb_t = qb.T.astype(exact)
    for first in range(0, len(a), TILE):
        rows = slice(first, first + TILE)
        coarse = (qa[rows].astype(exact) @ qb_t) * (sa[rows, None] * sb[None, :])
        # a.b - qa.qb = (a - qa).b + qa.(b - qb), and the length of qa is at most 1 + its error.
        bound = ea[rows, None] + (1 + ea[rows, None]) * eb[None, :]
        linked = coarse - bound >= threshold
        i, j = np.nonzero(~linked & (coarse + bound >= threshold))
        for part in range(0, len(i), 1 << 16):
            x, y = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
            linked[x, y] = np.einsum("ij,ij->i", a[first + x], b[y]) >= threshold
        yield first, linked


def _linked(threshold: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        same = key[2].as_py() == key[3].as_py()
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        vectors = np.array(table["embedding"].to_pylist(), np.float64)
        left = np.arange(len(node)) if same else np.flatnonzero(block == key[2].as_py())
        right = left if same else np.flatnonzero(block == key[3].as_py())
        links, groups = np.zeros(len(node), np.int64), Groups(len(node))
        if len(left) and len(right):
            for first, linked in cosine_links(vectors[left], vectors[right], threshold):
                rows = left[first:first + len(linked)]
                if same:
                    linked[np.arange(len(rows)), first + np.arange(len(rows))] = False
                links[rows] += linked @ copies[right]
                if not same:
                    links[right] += copies[rows] @ linked
                for row in np.flatnonzero(linked.any(axis=1)):
                    groups.join(np.append(right[linked[row]], rows[row]))
        return pa.table({"node": node, "joined": node[groups.label], "links": links})
    return run


def link_embeddings(vectors: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Link the vectors (vec_id, embedding, label) of one label whose cosine reaches ``threshold``.

    One row per input row: vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable by links, itself included) and kept (whether it is that one). A null, empty or
    zero vector, one with a null or non-finite component, and one without a label or a vec_id link
    with nothing; vectors of different length don't link. Repeated rows are linked as equal vectors.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = save_and_reload(
        rows.filter(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("length", F.size("embedding")), "vector-classes")
    found = save_and_reload(
        block_pairs(classes, ["label", "length"], "node", BLOCK_ROWS)
        .groupBy("label", "length", "block_a", "block_b")
        .applyInArrow(_linked(threshold), "node bigint, joined bigint, links bigint"), "vector-links")
    components = connected_components(found, "node", "joined")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
    result = classes.join(linked, "node").select(
        "label", "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    unlinked = rows.filter(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return (rows.filter(usable).join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .unionByName(unlinked)
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
