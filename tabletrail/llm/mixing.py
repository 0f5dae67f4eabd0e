"""Interleaving sources so that every prefix of the mixture keeps their target weights.

Each source's documents are cut into blocks of equal text size. A source of weight w must have its
i-th block placed no earlier than (i - 1) / w and no later than i / w; among the blocks whose time
has come, the one due first is taken. At every point the mixture then holds less than one block more
or less of any source than its weight asks for. Times are worked out in whole numbers from the weights
themselves, so nothing adds up however long the mixture is.

When a source runs out, the others go on with their weights scaled up. Nothing is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabletrail.session import save_and_reload

BLOCK_CHARS = 1 << 18
#: Documents of a source that are put in order by one task.
SLICE_DOCUMENTS = 2_000


def schedule(blocks: list[int], weights: list[float]) -> Iterator[tuple[int, int]]:
    """(source, block) for every place of the mixture, sources and their blocks counted from 0."""
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    whole = [int(w * scale) for w in exact]
    used = [0] * len(blocks)
    left = [s for s, n in enumerate(blocks) if n]
    while left:
        total, first = sum(whole[s] for s in left), used.copy()
        waiting = [(0, -(-total // whole[s]), s) for s in left]  # release, deadline, source
        due: list = []
        place = 0
        while True:
            while waiting and waiting[0][0] <= place:
                _, deadline, s = heapq.heappop(waiting)
                heapq.heappush(due, (deadline, s))
            _, s = heapq.heappop(due)
            yield s, used[s]
            used[s] += 1
            place += 1
            if used[s] == blocks[s]:
                left.remove(s)
                break
            i = used[s] - first[s]
            heapq.heappush(waiting, (i * total // whole[s], -(-(i + 1) * total // whole[s]), s))


def _write_schedule(blocks: list[int], weights: list[float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            places, slot = schedule(blocks, weights), 0
            while some := list(islice(places, 100_000)):
                numbers, of = zip(*some)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array(of, pa.int64()), pa.array(range(slot, slot + len(some)), pa.int64())],
                    names=["number", "block", "slot"])
                slot += len(some)
    return run


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block_chars: int = BLOCK_CHARS,
                flatten: float = 0.7) -> DataFrame:
    """All rows of ``docs`` (doc_id, text, source, ...) in mixed order, with their ``mix_slot``.

    Within a source, the order is random but fixed. ``weights`` gives each source's share of the text;
    without it, a source weighs its size to the power ``flatten``, which raises small sources. A
    source missing from ``weights`` weighs as little as the lightest; null is a source of its own.
    Null texts have no size. Rows are written in order: the files of the result follow one another,
    and so do the rows in them. A column ``mix_slot`` is replaced. The weights are scaled anew each
    time a source ends, so sources should be named collections and not single pages. A weight must be
    above 0: to leave a source out, filter it out first.
    """
    if bad := [s for s, w in (weights or {}).items() if not w > 0]:
        raise ValueError(f"weights of {bad} are not above 0")
    spark = docs.sparkSession
    chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    # The documents travel as one value, so that their columns can have any names.
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "mix_slot"]).alias("row"), "source", "doc_id", chars.alias("chars"),
                       F.xxhash64("doc_id", "text").alias("__order"))
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"))
    slices = F.greatest(F.ceil(F.col("docs") / SLICE_DOCUMENTS), F.lit(1))
    # The hash is cut into even ranges, so a large source is put in order by many tasks at once.
    part = F.floor((F.shiftrightunsigned("__order", 11) / float(1 << 53)) * F.col("slices")).cast("int")
    sliced = (rows.select("source", "__order", "chars")
              .join(counts.select(F.col("source").alias("of"), slices.alias("slices")), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("part", part))
    sizes = sliced.groupBy("source", "part", "slices").agg(F.sum("chars").alias("chars"))
    sizes = save_and_reload(sizes.withColumn("before", F.coalesce(F.sum("chars").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "mix-sizes")
    totals = {r["source"]: r["chars"] for r in sizes.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        weights = {s: max(n, 1) ** flatten for s, n in totals.items()}
    lightest = min(weights.values(), default=1.0)
    names = list(totals)
    # One row a block, written by one task as it goes.
    slots = save_and_reload(spark.range(0, 1, 1, 1).mapInArrow(
        _write_schedule([totals[s] // block_chars + 1 for s in names], [weights.get(s, lightest) for s in names]),
        "number int, block bigint, slot bigint"), "mix-schedule")
    numbers = spark.createDataFrame(list(enumerate(names)), f"number int, of {docs.schema['source'].dataType.simpleString()}")
    blocks = F.expr(f"explode(sequence(before div {block_chars}, (before + chars) div {block_chars}))")
    in_part = (sizes.join(numbers, F.col("source").eqNullSafe(F.col("of")))
               .select("number", "of", F.col("part").alias("of_part"), "before", blocks.alias("block")))
    places = (in_part.join(slots, ["number", "block"]).groupBy("of", "of_part", "before")
              .agg(F.array_sort(F.collect_list("slot")).alias("slots")))
    per_source = sizes.select(F.col("source").alias("of"), "slices").distinct()

    in_slice = Window.partitionBy("source", "part").orderBy("__order", "doc_id")
    placed = (rows.join(per_source, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("part", part)
              .withColumn("__start", F.sum("chars").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("chars"))
              .join(places, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))))
    # A source's blocks take rising slots.
    slot = F.expr(f"slots[cast((__start + before) div {block_chars} - before div {block_chars} as int)]")
    return (placed.withColumn("mix_slot", slot).select("row", "mix_slot", "__order")
            .repartitionByRange("mix_slot", "__order").sortWithinPartitions("mix_slot", "__order").select("row.*", "mix_slot"))
