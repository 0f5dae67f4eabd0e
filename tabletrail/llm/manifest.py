"""A manifest of a document table as a hash tree, and checks of single documents against it.

Every document is a leaf. The leaves of each source are hashed in runs of ``FANOUT``, these hashes
again, until one is left for the source; the sources' hashes are combined in the same way into one
root. A document then proves its place with the hashes of its siblings on the way up alone.

Each node of the tree carries the interval of leaf ranks that it covers. A node's parent is the one
whose interval holds its own, which a join finds within one bucket per level, and its siblings are the
rest of the parent's interval. The way up is worked out from the top down and once for a whole run of
leaves, so a document is joined to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrail.operators.ordered import global_position
from tabletrail.session import save_and_reload

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64  # characters of a digest
_PATH = "array<struct<before string, after string>>"


@dataclass
class Manifest:
    """``leaves``: doc_id, leaf, and its place (tree, n, first). ``runs``: what the leaves of a run share."""
    leaves: DataFrame
    runs: DataFrame


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for null."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _climb(nodes: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """The runs of every level, each with the number of leaves it covers, and the top node of each tree.

    ``nodes`` are leaves: tree, n (leaves in the tree), first (rank) and digest.
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    nodes = nodes.select("tree", "n", "first", F.col("first").alias("last"), "digest")
    levels, width, tops = [], 1, nodes.filter("n = 1")
    while width < most:
        nodes, width = nodes.filter(F.col("n") > width), width * FANOUT
        children = F.array_sort(F.collect_list(F.struct("first", "digest")))["digest"]
        runs = (nodes.groupBy("tree", "n", F.expr(f"first div {width}").alias("bucket"))
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.array_join(children, "").alias("children")))
        runs = save_and_reload(runs.withColumn("digest", F.sha2("children", 256)), "manifest-level")
        levels.append((width, runs))
        nodes = runs.select("tree", "n", "first", "last", "digest")
        tops = tops.unionByName(nodes.filter(F.col("n") <= width))
    return levels, tops


def _with_parent(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` (covering ``width`` leaves each) with the siblings on their way up as ``path``.

    ``path`` lists, from the node up, the hashes before and after it within each parent's interval.
    """
    above = parents.select(
        F.col("tree").alias("of"), F.col("bucket").alias("in"), F.col("first").alias("from"), F.col("last").alias("to"),
        F.col("children").alias("all"), F.col("path").alias("up"), "subroot", "root")
    inside = ((F.col("tree") == F.col("of")) & (F.expr(f"first div {width * FANOUT}") == F.col("in"))
              & F.expr("first between `from` and to"))
    place = F.expr(f"cast((first - `from`) div {width} as int) * {_HEX}")
    siblings = F.struct(F.substring("all", F.lit(1), place).alias("before"), F.substring("all", place + _HEX + 1, F.length("all")).alias("after"))
    # A node without siblings in a run of its own is hashed too; only the top of a tree has no run.
    path = F.when(F.col("all").isNull(), F.col("up")).otherwise(F.concat(F.array(siblings), F.col("up")))
    return nodes.join(above, inside).withColumn("path", path).drop("of", "in", "from", "to", "all", "up")


def _lowest_runs(levels: list[tuple[int, DataFrame]], tops: DataFrame) -> DataFrame:
    """The runs of leaves with the path from each run to the root.

    ``tops`` has the path above each tree. A tree of one leaf has no run, so its top stands in for it.
    """
    end = tops.select("tree", "n", F.lit(0).cast("bigint").alias("bucket"), F.lit(0).cast("bigint").alias("first"),
                      (F.col("n") - 1).alias("last"), F.lit(None).cast("string").alias("children"), "path", "subroot", "root")
    below = end.limit(0)
    for width, runs in reversed(levels):
        parents = below.unionByName(end.filter(F.col("n").between(width // FANOUT + 1, width)))
        below = save_and_reload(_with_parent(runs.drop("digest"), parents, width).select(*end.columns), "manifest-paths")
    return below.unionByName(end.filter("n = 1"))


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id", group: str = "source") -> Manifest:
    """Hash all rows of ``docs`` into one tree, ordered by ``key`` within each ``group``.

    Nulls come first in both orders and are values of their own. Repeated rows are leaves of their own;
    rows that share a key are ordered by their digest. Columns that aren't named don't count. An empty
    table has no leaves and no root.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.col(group).alias("source"), leaf_digest(columns).alias("leaf"))
    placed = save_and_reload(global_position(rows, [F.col("source"), F.col("doc_id"), F.col("leaf")], "at"), "manifest-leaves")
    groups = placed.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start"))
    groups = save_and_reload(global_position(groups, [F.col("source")], "tree"), "manifest-groups").withColumnRenamed("source", "name")
    leaves = (placed.join(groups, F.col("source").eqNullSafe(F.col("name")))
              .select("doc_id", "leaf", "tree", "n", (F.col("at") - F.col("start")).alias("first")))
    leaves = save_and_reload(leaves, "manifest-ranks")
    levels, tops = _climb(leaves.withColumnRenamed("leaf", "digest"))
    tops = save_and_reload(tops.select("tree", "n", "digest"), "manifest-subroots")

    # The same once more, with the sources' hashes as the leaves of a single tree.
    sources = tops.select(F.lit(0).cast("bigint").alias("tree"), F.lit(tops.count()).cast("bigint").alias("n"), (F.col("tree") - 1).alias("first"),
                          "digest", F.col("tree").alias("source"), F.col("n").alias("leaves"))
    upper, top = _climb(sources)
    top = top.select("tree", "n", F.expr(f"cast(array() as {_PATH})").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    placed_sources = _with_parent(sources, _lowest_runs(upper, top), 1)
    per_source = save_and_reload(placed_sources.select(
        F.col("source").alias("tree"), F.col("leaves").alias("n"), "path", F.col("digest").alias("subroot"), "root"), "manifest-sources")
    return Manifest(leaves, save_and_reload(_lowest_runs(levels, per_source), "manifest-runs"))


def verify_documents(manifest: Manifest, docs: DataFrame, columns: Sequence[str] = COLUMNS, key: str = "doc_id") -> DataFrame:
    """Check the rows of ``docs`` against the manifest: one row per leaf.

    doc_id, leaf, subroot (of its source), root, proof_sha256 (of all siblings on its way up),
    folded_root (what ``docs`` gives in the leaf's place with those siblings) and verified (whether that
    is the root). If several rows of ``docs`` share the doc_id, the leaf's own content counts if it is
    among them, else the smallest digest. A document that ``docs`` lacks has no folded_root and
    isn't verified.
    """
    found = save_and_reload(docs.select(F.col(key).alias("id"), leaf_digest(columns).alias("digest")), "manifest-found")
    exact = found.distinct().withColumnRenamed("id", "same_id")
    any_ = found.groupBy("id").agg(F.min("digest").alias("other"))
    shown = (manifest.leaves.join(any_, F.col("doc_id").eqNullSafe(F.col("id")), "left")
             .join(exact, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("leaf") == F.col("digest")), "left")
             .select("doc_id", "leaf", "tree", "first", F.coalesce("digest", "other").alias("shown")))
    proved = _with_parent(shown, manifest.runs, 1)
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("path", F.col("shown"), lambda acc, s: F.sha2(F.concat(s["before"], acc, s["after"]), 256))
    return (proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
