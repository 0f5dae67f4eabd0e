"""Conversations that start with the same turns, as a trie of shared prefixes.

Every prefix of a conversation gets a digest, and a count-min sketch of all digests tells which
prefixes can't be shared: an estimate of one is never too low. What follows such a prefix belongs to
one conversation and is written where it is found. Only the others are shuffled and grouped exactly,
so a fuller sketch costs time but changes no result.

A node is named by its smallest member and its depth. Its figures are sums over its members, to
which each conversation adds by itself once it is known how far it shares its turns with a smaller
one. So neither a common first turn nor many copies of a conversation meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta
from tabletrail.session import save_and_reload

#: Counters of the sketch, one byte each, in ``PROBES`` rows. They go up to two: more isn't asked.
COUNTERS = 1 << 24
PROBES = 4
_CHUNK = 1 << 12
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD = (1 << 64) - 1


@dataclass
class Trie:
    """``nodes``: one row per distinct prefix. ``ends``: the node (conv_id, depth) at which each ``member`` ends."""
    nodes: DataFrame
    ends: DataFrame


def _run_starts(ids: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1))


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Depth, prefix digests and characters so far of each row, counted within this partition.

    A digest is a polynomial of the turns' own digests, so what is counted from the middle of a
    conversation on can be put behind its start later.
    """
    state, held = (None, 0, 0, 0, 0), None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, part, chars = (batch.column(i).to_numpy() for i in (0, 1, 3))
        turns = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u8").reshape(-1, 2)
        starts = _run_starts(ids)
        of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
        goes_on = ids[0] == state[0]
        depth = np.arange(len(ids)) - starts[of]
        sums = []
        for lane, base in enumerate(_BASES):
            steps = np.full(depth.max() + 1, base, np.uint64)
            steps[0] = 1
            powers = np.multiply.accumulate(steps)
            total = np.cumsum(turns[:, lane] * powers[depth])
            total -= np.concatenate((np.zeros(1, np.uint64), total))[starts][of]
            if goes_on:
                first = of == 0
                total[first] = total[first] * np.uint64(pow(base, state[1], 1 << 64)) + np.uint64(state[2 + lane])
            sums.append(total)
        up = np.roll(sums[0], 1)
        up[starts] = 0
        if goes_on:
            up[0] = state[2]
        read = np.cumsum(chars)
        read -= np.concatenate(([0], read))[starts][of]
        if goes_on:
            depth[of == 0] += state[1]
            read[of == 0] += state[4]
        state = (ids[-1], int(depth[-1]) + 1, int(sums[0][-1]), int(sums[1][-1]), int(read[-1]))
        rows = [ids, part, depth, *(s.view(np.int64) for s in (*sums, up)), chars, read]
        if held is not None:
            rows = [np.concatenate((h, r)) for h, r in zip(held, rows)]
        # Whether a conversation ends here shows only in the row that follows.
        held = [r[-1:] for r in rows]
        if len(rows[0]) > 1:
            yield _numbered([r[:-1] for r in rows], rows[0][1:] != rows[0][:-1])
    if held is not None:
        yield _numbered(held, np.ones(1, bool))


_ROW = "conv_id bigint, part int, depth bigint, a bigint, b bigint, up bigint, chars bigint, read bigint, ends boolean"


def _numbered(rows: list[np.ndarray], ends: np.ndarray) -> pa.RecordBatch:
    names = [c.split()[0] for c in _ROW.split(", ")]
    return pa.RecordBatch.from_arrays([*map(pa.array, rows), pa.array(ends)], names=names)


@dataclass
class _Seams:
    """Conversations that go on from one range of rows to the next."""
    before: dict[int, tuple]  # what a range's first conversation has before it: id, rows, digests, characters
    open: dict[int, int]  # the conversation that ends in a later range


def _seams(rows: DataFrame) -> _Seams:
    """One row per range comes to the driver, whatever the number of conversations."""
    row = F.struct("conv_id", "depth", "a", "b", "read")
    edges = rows.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(row).alias("last")).orderBy("part").collect()
    seams, before, range_before = _Seams({}, {}), None, None
    for e in edges:
        last = (e["last"]["conv_id"], e["last"]["depth"] + 1, e["last"]["a"] & _WORD, e["last"]["b"] & _WORD, e["last"]["read"])
        if before is not None and before[0] == e["first"]:
            seams.before[e["part"]], seams.open[range_before] = before, before[0]
            if last[0] == before[0]:
                digests = ((x * pow(base, before[1], 1 << 64) + y) & _WORD for x, y, base in zip(last[2:4], before[2:4], _BASES))
                last = (last[0], last[1] + before[1], *digests, last[4] + before[4])
        before, range_before = last, e["part"]
    return seams


def _whole(batch: pa.RecordBatch, seams: _Seams) -> dict[str, np.ndarray]:
    """The columns of a batch, now counted from the start of each conversation."""
    row = {n: c.to_numpy(zero_copy_only=False).copy() for n, c in zip(batch.schema.names, batch.columns)}
    for p in np.unique(row["part"]):
        if p in seams.before:
            conv, n, x, y, read = seams.before[p]
            here = (row["part"] == p) & (row["conv_id"] == conv)
            for name, base, start in (("a", _BASES[0], x), ("b", _BASES[1], y), ("up", _BASES[0], x)):
                lane = row[name].view(np.uint64)
                lane[here] = lane[here] * np.uint64(pow(base, n, 1 << 64)) + np.uint64(start)
            row["depth"][here] += n
            row["read"][here] += read
        if p in seams.open:
            row["ends"] &= (row["part"] != p) | (row["conv_id"] != seams.open[p])
    return row


def _slots(digests: np.ndarray, counters: int) -> np.ndarray:
    """The counters of each digest, one in each row of the sketch."""
    width = counters // PROBES
    h = digests.view(np.uint64)
    return np.stack([(ta.mix(h + np.uint64(i)) % np.uint64(width)).astype(np.int64) + i * width for i in range(PROBES)])


def _count(seams: _Seams, counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(counters, np.uint8)
        for batch in batches:
            slots, n = np.unique(_slots(_whole(batch, seams)["a"], counters), return_counts=True)
            sketch[slots] = np.minimum(sketch[slots] + n, 2)
        chunks = sketch.reshape(-1, _CHUNK)
        for i in np.flatnonzero(chunks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([chunks[i].tobytes()], pa.binary())], names=["chunk", "counts"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of each chunk, which come one after the other; tells which are above one."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], names=["chunk", "many"])
    chunk, total = None, None
    for batch in batches:
        for number, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = np.frombuffer(counts.as_buffer(), np.uint8)
            if number == chunk:
                total = np.minimum(total + counts, 2)
            else:
                if chunk is not None:
                    yield done()
                chunk, total = number, counts
    if chunk is not None:
        yield done()


def _sketch(rows: DataFrame, seams: _Seams, counters: int) -> np.ndarray:
    """For each counter, whether more than one conversation has a prefix there: one bit each."""
    merged = (rows.mapInArrow(_count(seams, counters), "chunk int, counts binary").repartition("chunk")
              .sortWithinPartitions("chunk").mapInArrow(_merge, "chunk int, many binary"))
    many = np.zeros((counters // _CHUNK, _CHUNK // 8), np.uint8)
    for r in merged.collect():
        many[r["chunk"]] = np.frombuffer(r["many"], np.uint8)
    return many.ravel()


_PREFIX = "conv_id bigint, depth bigint, a bigint, b bigint, chars bigint, read bigint, ends boolean, alone boolean"


def _screen(seams: _Seams, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PREFIX.split(", ")]
        for batch in batches:
            row = _whole(batch, seams)
            single = []
            for digests in (row["a"], row["up"]):
                slots = _slots(digests, 8 * len(sketch.value))
                single.append(~(sketch.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool).all(axis=0))
            # The node above has to be known too, or its name is still open.
            row["alone"] = single[0] & single[1] & (row["depth"] > 0)
            yield pa.RecordBatch.from_arrays([pa.array(row[n]) for n in names], names=names)
    return run


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, counters: int = COUNTERS) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id bigint, turn, role, text).

    ``conversations`` (conv_id) adds those without turns. ``counters`` is the size of the sketch, a
    multiple of 16,384; a task holds it once, and the driver an eighth of it. ``nodes`` has, for every distinct sequence of
    first turns, from the empty one on: conv_id (smallest member) and depth, which name the node;
    parent_conv_id (null for the root), n_convs (members), n_ends (members without a further turn),
    n_children, n_leaves (childless nodes from here on) and saved_chars: the characters of text that
    needn't be processed again from here on if each node is processed once.

    Turns come in rising order, null first; turns of one number are ordered by a digest of role and
    text. A null role or text is empty, and repeated rows are turns of their own. Rows without a conv_id
    are in no conversation. Without conversations there is no node.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = save_and_reload(turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("is_turn"), "turn", digest.alias("digest"), F.length(text).cast("bigint").alias("chars")), "turn-digests")
    known = rows if conversations is None else rows.select("conv_id").unionByName(conversations.select("conv_id").filter("conv_id is not null"))
    heads = known.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
        F.lit(bytes(16)).alias("digest"), F.lit(0).cast("bigint").alias("chars"))
    order = ["conv_id", "is_turn", "turn", "digest"]
    ranges = rows.unionByName(heads).repartitionByRange(*order).sortWithinPartitions(*order)
    running = save_and_reload(ranges.select("conv_id", F.spark_partition_id().alias("part"), "digest", "chars").mapInArrow(_running, _ROW), "running-digests")

    seams = _seams(running)
    sketch = spark.sparkContext.broadcast(_sketch(running, seams, counters))
    prefixes = save_and_reload(running.mapInArrow(_screen(seams, sketch), _PREFIX), "prefixes")
    tails, open_ = prefixes.filter("alone"), prefixes.filter("not alone")

    groups = save_and_reload(open_.groupBy("a", "b").agg(
        F.min("conv_id").alias("owner"), F.expr("count_if(not ends) = 0").alias("childless")), "prefix-groups")
    shared = save_and_reload(open_.join(groups, ["a", "b"]).withColumn("owned", F.expr("owner = conv_id")), "shared-prefixes")
    # From which depth on a conversation is the smallest member, and what it shares before that.
    members = save_and_reload(shared.groupBy("conv_id").agg(
        F.min(F.when(F.col("owned"), F.col("depth"))).alias("own_from"),
        F.max(F.when(~F.col("owned"), F.col("read"))).alias("shared_read"),
        F.max(F.when(~F.col("owned"), F.struct("depth", "owner")))["owner"].alias("branches_off"),
        F.coalesce(F.max(F.when(F.col("ends"), F.col("owned") & F.col("childless"))), F.lit(True)).alias("leaf")), "trie-members")
    nodes = shared.join(members, "conv_id").groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.max(F.when(F.col("owned"), F.when(F.col("own_from") < F.col("depth"), F.col("conv_id")).otherwise(F.col("branches_off")))).alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if("ends").alias("n_ends"),
        F.count_if(~F.col("ends") & (F.col("own_from") <= F.col("depth") + 1)).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("owned"), 0).otherwise(F.col("shared_read") - F.col("read") + F.col("chars"))).alias("saved_chars")).drop("a", "b")
    one, ends = F.lit(1).cast("bigint"), F.col("ends").cast("bigint")
    alone = tails.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), ends.alias("n_ends"),
                         (1 - ends).alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_chars"))
    ended = shared.filter("ends").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    return Trie(nodes.unionByName(alone), ended.unionByName(tails.filter("ends").select("conv_id", "depth", F.col("conv_id").alias("member"))))
