"""Whole batches of texts as flat numpy arrays.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The functions here work on that
buffer directly, so finding words or hashing thousands of slices takes a few array passes and no
Python loop over characters. Every text is kept whole; a block ends only between two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text looked at in one go. The arrays made from it take many times as much memory.
BLOCK_BYTES = 1 << 20
#: Text that Spark hands to Python at once.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session now hands texts to Python in batches of bounded size unless it has a setting.

    Texts vary in length so much that a number of rows bounds no memory.
    """
    conf = docs.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, BATCH_BYTES)
    return docs


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, their texts' bytes, n + 1 offsets) for runs of rows; a null text counts as empty.

    A block holds up to ``max_bytes`` of text, or a single longer text.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        n = len(texts)
        if n == 0:
            continue
        wide = pa.types.is_large_string(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[texts.offset:texts.offset + n + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), n)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (bytes other than space and tab to carriage return), and how
    many words precede each text: ``n + 1`` counts."""
    inside = ~_SPACE[data]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[heads] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[heads[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit values: ``n + 1`` numbers, from which ``slice_hashes`` gives
    the hash of any slice in constant time."""
    power, _ = _power_tables(len(values))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=out[1:])
    return out


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``running_hashes`` of bytes."""
    return running_hashes(_BYTE_VALUES[data])


def slice_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values: ``len(items) - size + 1`` of them."""
    n = max(len(items) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = mix(out + items[i:i + n])
    return out


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, ``counts`` long each, as one Arrow list per run."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


class RecentlyUsed(dict):
    """Remembers what ``make`` returned for each key, in bounded memory.

    Once ``size`` keys are held, they become the older half: a key asked for again moves on, the rest
    is forgotten with the next change.
    """

    def __init__(self, make: Callable, size: int = 50_000) -> None:
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
