"""Token ids in binary files, with constant-time access by document id.

A dataset is a folder of shards in rising order of doc_id. A shard file holds, one after the other,
a header, an index and the raw ids (little-endian unsigned integers, of 16 bits if the vocabulary
allows it, else of 32). The index is a minimal
perfect hash: bit arrays in which every document found a slot of its own, level by level; the number
of bits set before that slot is the document's row in a table of fingerprint, start and length. No
keys are stored; the fingerprint tells a document that isn't there, but for one in 4 billion.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabletrail.llm import text_arrays as ta
from tabletrail.session import new_run_dir, save_and_reload
from tabletrail.sources.files import filesystem, join_path

MAGIC = b"TOKIDX01"
_ROW = np.dtype([("fingerprint", "<u4"), ("length", "<u4"), ("start", "<u8")])
#: Documents of a shard; at 1,000 tokens each, its ids take 40 or 80 MB.
SHARD_DOCUMENTS = 20_000


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    return ta.mix(ta.mix(keys.astype(np.int64).view(np.uint64)) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))


class KeyIndex:
    """Minimal perfect hash from a set of 64-bit keys to 0 ... n - 1."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels  # booleans
        self.before = np.cumsum([0] + [int(level.sum()) for level in levels])
        self.ranks = [np.cumsum(level) - level for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Keys must differ. On each level, the keys alone in their slot stay; the others go on."""
        levels, left = [], keys
        while len(left):
            slots = (_hashed(left, len(levels)) % np.uint64(2 * len(left) + 1)).astype(np.int64)
            alone = np.bincount(slots, minlength=2 * len(left) + 1) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that isn't in the set."""
        out = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            slots = (_hashed(keys[left], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[slots]
            out[left[hit]] = self.before[i] + self.ranks[i][slots[hit]]
            left = left[~hit]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hashed(keys, 99) >> np.uint64(32)).astype(np.uint32)


def pack_shard(keys: np.ndarray, ids: list[np.ndarray], width: int = 4) -> bytes:
    """The bytes of a shard file for different ``keys`` and the ids of each, ``width`` bytes an id."""
    index = KeyIndex.build(keys)
    rows = np.zeros(len(keys), _ROW)
    lengths = np.array([len(x) for x in ids], np.int64)
    at = index.find(keys)
    rows["fingerprint"][at], rows["length"][at] = _fingerprints(keys), lengths
    rows["start"][at] = np.cumsum(lengths) - lengths
    bits = [struct.pack("<Q", len(level)) + np.packbits(level).tobytes() for level in index.levels]
    return b"".join([MAGIC, struct.pack("<QQQ", width, len(keys), len(bits)), *bits, rows.tobytes(),
                     *(x.astype(f"<u{width}").tobytes() for x in ids)])


class Shard:
    """A shard file that has been read."""

    def __init__(self, body: bytes) -> None:
        if body[:8] != MAGIC:
            raise ValueError("not a token id shard")
        width, n, n_levels = struct.unpack_from("<QQQ", body, 8)
        at, levels = 32, []
        for _ in range(n_levels):
            size, = struct.unpack_from("<Q", body, at)
            packed = np.frombuffer(body, np.uint8, (size + 7) // 8, at + 8)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += 8 + len(packed)
        self.index, self.rows = KeyIndex(levels), np.frombuffer(body, _ROW, n, at)
        self.ids = np.frombuffer(body, f"<u{width}", -1, at + self.rows.nbytes)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each key's ids within the shard; -1 for a key that isn't there."""
        at = self.index.find(keys)
        there = at >= 0
        there[there] = self.rows["fingerprint"][at[there]] == _fingerprints(keys[there])
        start, length = np.full(len(keys), -1, np.int64), np.full(len(keys), -1, np.int64)
        start[there], length[there] = self.rows["start"][at[there]], self.rows["length"][at[there]]
        return start, length


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, one different word at a time.

    As no token spans two words, a text's ids are those of its words. A word seen before costs a
    look-up. Words of plain letters and marks go to the tokenizer's model directly, cut and spelled
    as the tokenizer's own steps would; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.cut = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        # Byte-level models spell the bytes that can't be printed with the letters from 256 on.
        shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.spelling = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.words, self.pieces = ta.RecentlyUsed(self._word, 250_000), ta.RecentlyUsed(self._piece, 250_000)

    def _piece(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)
        ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        if word.isalpha():  # letters a to z
            return self.pieces[text]
        # Below U+0130, letters change case one by one and are in composed form already.
        if text.isprintable() and max(text) < "İ":
            return b"".join([self.pieces[piece] for piece in self.cut(text.lower())])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian 32-bit integers."""
        return b"".join(map(self.words.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder, with the words it has seen, for all tasks of a Python process."""
    return WordEncoder(tokenizer)


def _write(root: str, tokenizer, end_id: int):
    def save(keys: list[int], ids: list[np.ndarray], width: int) -> pa.RecordBatch:
        fs, base = filesystem(root)
        name = f"ids-{uuid.uuid4().hex}.bin"  # another attempt of this task writes another file
        with fs.open_output_stream(join_path(base, name)) as out:
            out.write(pack_shard(np.array(keys, np.int64), ids, width))
        return pa.RecordBatch.from_pydict({"file": [name], "first_id": pa.array([keys[0]], pa.int64()), "last_id": pa.array([keys[-1]], pa.int64()),
                                           "n_docs": pa.array([len(keys)], pa.int64()),
                                           "n_ids": pa.array([sum(map(len, ids))], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        width = 2 if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        kind, end = np.dtype(f"<u{width}"), np.array([end_id], f"<u{width}")
        keys: list[int] = []
        ids: list[np.ndarray] = []
        for rows, data, offsets in ta.text_blocks(batches, "text"):
            raw = data.tobytes()
            for key, a, b in zip(rows.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                if keys and keys[-1] == key:
                    continue  # of repeated ids, the first text counts
                if len(keys) >= SHARD_DOCUMENTS:
                    yield save(keys, ids, width)
                    keys, ids = [], []
                keys.append(key)
                ids.append(np.append(np.frombuffer(encoder.encode(raw[a:b]), "<u4").astype(kind), end))
        if keys:
            yield save(keys, ids, width)
    return run


def write_token_files(docs: DataFrame, root: str | None = None, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids as shards under ``root``.

    Each document's ids end with ``end_id``. A null text counts as empty; rows without a doc_id can't
    be found again and are left out; of rows that share a doc_id, the alphabetically first text is
    written. Returns the manifest, one row per shard: path, first_id, last_id, n_docs, n_ids, and
    start (ids in all shards before it). ``root`` is a new folder under the shared one by default.
    """
    spark = docs.sparkSession
    root = root or new_run_dir(spark, "token-ids")
    fs, base = filesystem(root)
    fs.create_dir(base, recursive=True)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:  # under 2 MB, whatever the corpus
        tokenizer = spark.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text").filter("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = save_and_reload(ordered.mapInArrow(
        _write(root, tokenizer, end_id), "file string, first_id bigint, last_id bigint, n_docs bigint, n_ids bigint"), "token-shards")
    # One row per shard of thousands of documents.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select(F.concat(F.lit(root.rstrip("/") + "/"), "file").alias("path"), "first_id", "last_id", "n_docs", "n_ids",
                         F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def _read(group: tuple, table: pa.Table) -> pa.Table:
    keys = table["doc_id"].to_numpy()
    fs, path = filesystem(group[0].as_py())
    with fs.open_input_stream(path) as file:
        shard = Shard(file.read())
    start, length = shard.look_up(keys)
    there = length >= 0
    return pa.table({
        "doc_id": keys[there], "start": start[there] + table["shard_start"].to_numpy()[there], "n_tokens": length[there],
        "ids": pa.array([shard.ids[a:a + n].astype("<u4").tobytes() for a, n in zip(start[there], length[there])], pa.binary())})


def read_token_ids(doc_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Look up documents (doc_id) in the shards of ``manifest``.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned
    32-bit integers) for each row whose document is there. Only the shards that hold a wanted document are read, each once.
    """
    keys = doc_ids.select(F.col("doc_id").cast("bigint")).filter("doc_id is not null")
    # Shards are filed under the one or two stretches of ids that they touch, each a power of 16 long and no
    # shorter than the shard: a document then meets its shard by equal keys, however many shards there are.
    half = F.shiftright("last_id", 1) - F.shiftright("first_id", 1)
    places = manifest.select("path", "first_id", "last_id", F.col("start").alias("shard_start"),
                             F.least(F.ceil((F.length(F.bin(half)) + 1) / 4) * 4, F.lit(63)).cast("int").alias("bits"))
    places = places.withColumn("stretch", F.explode(F.array_distinct(F.expr("array(shiftright(first_id, bits), shiftright(last_id, bits))"))))
    lengths = [r["bits"] for r in places.select("bits").distinct().collect()] or [63]  # 16 at most
    wanted = (keys.withColumn("bits", F.explode(F.array(*map(F.lit, lengths)))).withColumn("stretch", F.expr("shiftright(doc_id, bits)"))
              .join(places, ["bits", "stretch"]).filter(F.col("doc_id").between(F.col("first_id"), F.col("last_id"))))
    # The keys are small, but each shard is a file to read: without a fixed number, few tasks would get them all.
    tasks = int(doc_ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.select("doc_id", "path", "shard_start").repartition(tasks, "path").groupBy("path").applyInArrow(
        _read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
