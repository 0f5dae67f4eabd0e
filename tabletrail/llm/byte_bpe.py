"""Byte-level BPE encoding and decoding of whole texts, batch by batch.

The texts are first cut into pieces: contractions, and runs of letters, numbers, other characters
or white space. Instead of running a regular expression, every code point is replaced by a class,
and each class is a function from what stands before it to what stands after it. Composing such
functions is associative, so one parallel scan gives the state before every code point, and with it
every cut at once. Each different piece is merged once and remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrail.llm import text_arrays as ta

# Classes of code points: a letter, a number, anything else, an apostrophe that starts a contraction
# of one or two letters, a space, other white space.
LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, SPACE, BLANK = range(7)
# States: nothing open; after a space; in letters, numbers or others; 1 or 2 letters of a
# contraction still to come.
_OPEN, _SPACED, _LETTERS, _NUMBERS, _OTHERS, _ONE_LEFT, _TWO_LEFT = range(7)
_NEXT = np.array([
    [_LETTERS, _LETTERS, _LETTERS, _LETTERS, _LETTERS, _OPEN, _ONE_LEFT],
    [_NUMBERS] * 7,
    [_OTHERS] * 7,
    [_ONE_LEFT, _OTHERS, _ONE_LEFT, _ONE_LEFT, _OTHERS, _ONE_LEFT, _ONE_LEFT],
    [_TWO_LEFT, _OTHERS, _TWO_LEFT, _TWO_LEFT, _OTHERS, _TWO_LEFT, _TWO_LEFT],
    [_SPACED] * 7,
    [_OPEN] * 7], np.uint8)


@cache
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that arise from the classes' functions (classes first, then the same from a
    text's first code point, where nothing is open), and the table of their compositions."""
    functions = [tuple(f) for f in _NEXT] + [(int(f[_OPEN]),) * 7 for f in _NEXT]
    seen = {f: i for i, f in reversed(list(enumerate(functions)))}
    table: dict[tuple[int, int], int] = {}
    i = 0
    while i < len(functions):
        for j in range(i + 1):
            for a, b in ((i, j), (j, i)):
                f = tuple(functions[b][s] for s in functions[a])
                if f not in seen:
                    seen[f] = len(functions)
                    functions.append(f)
                table[a, b] = seen[f]
        i += 1
    out = np.zeros((len(functions),) * 2, np.uint8)
    for (a, b), f in table.items():
        out[a, b] = f
    return out, np.array(functions, np.uint8)


def _scan(codes: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """For each position, the composition of all functions up to it."""
    if len(codes) < 2:
        return codes
    even = len(codes) // 2 * 2
    pairs = _scan(compose[codes[0:even:2], codes[1:even:2]], compose)
    out = np.empty_like(codes)
    out[0] = codes[0]
    out[1:even:2] = pairs
    out[2::2] = compose[pairs[:len(codes[2::2])], codes[2::2]]
    return out


@cache
def _classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables that tiktoken itself uses."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, sys.maxunicode + 1))))
    out = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        # What the pattern doesn't match is left out, and each byte left is a token.
        matches = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        out[[ord(c) for c in bytes(matches.encode_ordinary(every)).decode()]] = kind
    out[0x20] = SPACE
    return out


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes and the position of each one's first byte."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.uint32)
    if len(at) == len(data):
        return lead, at
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint32)
    rest = [padded[at + i] & 0x3F for i in (1, 2, 3)]
    points = np.where(lead < 0x80, lead, np.where(
        lead < 0xE0, (lead & 0x1F) << 6 | rest[0], np.where(
            lead < 0xF0, (lead & 0x0F) << 12 | rest[0] << 6 | rest[1],
            (lead & 0x07) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2])))
    return points, at


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece of the texts starts, in bytes."""
    points, at = code_points(data)
    n = len(points)
    if n == 0:
        return at
    first = np.zeros(n + 2, bool)
    first[np.searchsorted(at, offsets)] = True  # of its text; the end of the last text counts too
    kind = _classes()[points]
    quote = np.flatnonzero(points == ord("'"))
    after = np.concatenate((points, [0, 0]))
    one, two = after[quote + 1], after[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[quote + 1]
    long = (((one == ord("l")) & (two == ord("l"))) | (np.isin(one, [ord("r"), ord("v")]) & (two == ord("e"))))
    kind[quote[long & ~first[quote + 1] & ~first[quote + 2]]] = APOSTROPHE_2
    kind[quote[short]] = APOSTROPHE_1
    compose, functions = _compositions()
    states = np.empty(n, np.uint8)
    states[1:] = functions[_scan(kind + np.uint8(len(_NEXT)) * first[:n], compose)[:-1], 0]
    states[first[:n]] = _OPEN
    blank = kind >= SPACE
    follows = np.concatenate((~blank[1:], [False])) & ~first[1:n + 1]
    # What each state and class say about a cut before the code point.
    joins = np.zeros((7, 7), bool)
    joins[[_SPACED, _LETTERS, _ONE_LEFT, _TWO_LEFT], LETTER] = True
    joins[[_SPACED, _NUMBERS], NUMBER] = True
    for c in (OTHER, APOSTROPHE_1, APOSTROPHE_2):
        joins[[_SPACED, _OTHERS], c] = True
    in_blank = np.concatenate(([False], blank[:-1])) & ~first[:n]
    cut = np.where(blank, ~in_blank | follows, ~joins[states, kind])
    return at[cut | first[:n]]


class BytePairEncoder:
    """Encodes and decodes with the merge ranks of a .tiktoken file (given as its bytes)."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        # Its pattern takes any text as one piece, so that it only merges pairs.
        self.merger = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.merged = ta.RecentlyUsed(self.merge)

    def merge(self, piece: bytes) -> bytes:
        """The ids of one piece, as little-endian 32-bit integers."""
        return np.array(self.merger.encode_ordinary(piece.decode("utf-8")), "<u4").tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        starts = piece_starts(data, offsets)
        raw, merged = data.tobytes(), self.merged
        cuts = starts.tolist() + [len(raw)]
        before = np.searchsorted(starts, offsets).tolist()
        return [b"".join([merged[raw[a:b]] for a, b in zip(cuts[first:last], cuts[first + 1:last + 1])])
                for first, last in zip(before, before[1:])]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")])


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder, with the pieces it has seen, for all tasks of a Python process."""
    return BytePairEncoder(rank_file)


def _encoded(rank_file, kind: str, results):
    """An Arrow function from texts to what ``results`` makes of the encoder and each block's ids."""
    @F.arrow_udf(kind)
    def encode(text: pa.Array) -> pa.Array:
        encoder = _encoder(rank_file.value)
        blocks = ta.text_blocks([pa.RecordBatch.from_arrays([text], names=["text"])], "text")
        found = [results(encoder, encoder.encode(data, offsets)) for _, data, offsets in blocks]
        return pa.concat_arrays(found) if found else results(encoder, [])
    return encode


def _as_ids(encoder: BytePairEncoder, ids: list[bytes]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], names=["n_tokens", "ids"])


def _as_digests(encoder: BytePairEncoder, ids: list[bytes]) -> pa.Array:
    digests = [[hashlib.sha256(x).hexdigest() for x in some] for some in (ids, map(encoder.decode, ids))]
    return pa.StructArray.from_arrays([pa.array([len(x) // 4 for x in ids], pa.int64()), *(pa.array(d, pa.string()) for d in digests)],
                                      names=["n_tokens", "ids_sha256", "decoded_sha256"])


def _read_ranks(docs: DataFrame, rank_path: str | None):
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:  # under a megabyte, whatever the corpus
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Add n_tokens and ids (little-endian unsigned 32-bit integers in one binary value) to ``docs``.

    ``text`` is encoded whole, without special tokens; a null text counts as empty. Columns of these
    two names are replaced. ``rank_path`` is a .tiktoken file on the driver's machine.
    """
    rest = ta.in_small_batches(docs).drop("n_tokens", "ids")
    encode = _encoded(_read_ranks(docs, rank_path), "n_tokens bigint, ids binary", _as_ids)
    return rest.withColumn("__encoded", encode("text")).select(*rest.columns, "__encoded.*")


def encode_round_trip(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of each document's ids and of the bytes decoded from them."""
    encode = _encoded(_read_ranks(docs, rank_path), "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _as_digests)
    return ta.in_small_batches(docs).select("doc_id", encode("text").alias("encoded")).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """The text of each row's ``ids``, in place of ``ids`` and ``n_tokens``; null where ids is null."""
    ranks = _read_ranks(encoded, rank_path)

    @F.pandas_udf("string")
    def decode(ids):
        encoder = _encoder(ranks.value)
        return ids.map(lambda x: None if x is None else encoder.decode(bytes(x)).decode("utf-8"))
    return encoded.withColumn("text", decode("ids")).drop("ids", "n_tokens")
