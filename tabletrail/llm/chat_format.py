"""Conversations as marked-up training texts, with the spans that a model learns to write.

A turn becomes ``<turn>role``, a line break, its text and ``</turn>``. Texts that contain such marks
get a backslash inside them, which reading takes out again. The marked-up texts of a whole batch are
put together at once: from the lengths of all segments follow their places in one buffer, into which
marks and texts are copied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNT_ROLE = "assistant"
#: A conversation longer than this goes on in further rows.
PART_BYTES = 64 << 20
_MARK, _ESCAPED = r"<(\\*/?turn>)", r"<\\(\\*/?turn>)"
_SLICE = 1 << 20
_LONG = 4096


def escape_role(role: str) -> str:
    """A role as it stands in a header: on one line and without marks."""
    return re.sub(_MARK, r"<\\\1", role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape(text: str) -> str:
    """A text without the backslashes that formatting put into its marks."""
    return re.sub(_ESCAPED, r"<\1", text) if "turn>" in text else text


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a formatted text."""
    for turn in formatted.split(CLOSE)[:-1]:
        role, text = turn[len(OPEN):].split("\n", 1)
        yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def assemble(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One buffer with the given slices of ``pool`` in order."""
    at = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(at[-1], np.uint8)
    for i in np.flatnonzero(lengths > _LONG):
        out[at[i]:at[i + 1]] = pool[starts[i]:starts[i] + lengths[i]]
    short = np.flatnonzero(lengths <= _LONG)
    before = np.concatenate(([0], np.cumsum(lengths[short])))
    cuts = np.searchsorted(before, np.arange(0, before[-1] + _SLICE, _SLICE)).clip(max=len(short))
    for first, last in zip(cuts, cuts[1:]):
        some, n = short[first:last], lengths[short[first:last]]
        within = np.arange(n.sum()) - np.repeat(before[first:last] - before[first], n)
        out[np.repeat(at[some], n) + within] = pool[np.repeat(starts[some], n) + within]
    return out


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an array of large strings, and its n + 1 offsets."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets


def _formatted(turns: pa.Table, heads: np.ndarray, parts: list[int]) -> pa.RecordBatch:
    """One row for every run of turns; ``heads`` says where the runs start."""
    n = len(turns)
    roles = pc.dictionary_encode(turns["role"].combine_chunks())
    headers = [f"{OPEN}{escape_role(r)}\n" for r in roles.dictionary.to_pylist()]
    of = roles.indices.to_numpy()
    texts = pc.replace_substring_regex(turns["text"].combine_chunks(), _MARK, r"<\\\1")
    data, offsets = _bytes(texts)
    marks, mark_offsets = _bytes(pa.array([CLOSE, *headers], pa.large_string()))
    starts, lengths = np.empty((n, 3), np.int64), np.empty((n, 3), np.int64)
    starts[:, 0], lengths[:, 0] = mark_offsets[1 + of], np.diff(mark_offsets)[1 + of]
    starts[:, 1], lengths[:, 1] = offsets[:-1] + len(marks), np.diff(offsets)
    starts[:, 2], lengths[:, 2] = 0, len(CLOSE)
    out = assemble(np.concatenate((marks, data)), starts.ravel(), lengths.ravel())
    ends = np.append(heads[1:], n)
    row_ends = np.cumsum(lengths.sum(axis=1))[ends - 1]
    text = pa.LargeStringArray.from_buffers(len(heads), pa.py_buffer(np.concatenate(([0], row_ends))), pa.py_buffer(out))

    # The learnt spans, in code points from the start of the row.
    points = pc.utf8_length(texts).to_numpy()
    header_points = np.array([len(h) for h in headers], np.int64)[of]
    total = np.cumsum(header_points + points + len(CLOSE))
    row_start = np.concatenate(([0], total))[heads]
    first = total - points - len(CLOSE) - np.repeat(row_start, ends - heads)
    learnt = np.array([r == LEARNT_ROLE for r in roles.dictionary.to_pylist()], bool)[of]
    counts = np.concatenate(([0], np.cumsum(learnt)))
    spans = pa.StructArray.from_arrays([pa.array(first[learnt], pa.int64()), pa.array((first + points)[learnt], pa.int64())], names=["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.append(counts[heads], counts[-1]), pa.int32()), spans)
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].combine_chunks().take(pa.array(heads)), pa.array(parts, pa.int32()), text.cast(pa.string()), loss],
        names=["conv_id", "part", "text", "loss"])


def _format(part_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last conversation of a batch may go on in the next one, so its turns wait.
        held, part = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            turns = pa.Table.from_batches([batch])
            for name in ("role", "text"):
                turns = turns.set_column(turns.schema.get_field_index(name), name, turns[name].cast(pa.large_string()))
            turns = turns if held is None else pa.concat_tables([held, turns])
            ids = turns["conv_id"].combine_chunks()
            heads = np.concatenate(([0], np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)) + 1))
            last = heads[-1]
            if last:
                yield _formatted(turns[:last], heads[:-1], [part] + [0] * (len(heads) - 2))
                part = 0
            held = turns[last:]
            if pc.sum(pc.binary_length(held["text"])).as_py() > part_bytes:
                yield _formatted(held, np.zeros(1, np.int64), [part])
                held, part = None, part + 1
            elif last:
                held = held.take(pa.array(range(len(held))))  # lets go of the batch
        if held is not None:
            yield _formatted(held, np.zeros(1, np.int64), [part])
    return run


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id, part, text and loss.

    ``loss`` lists the spans (start, end) of ``text``, in characters from 0, that hold the assistant's
    words. Turns come in rising order, null first; turns of one number are ordered by role and text. A
    null role or text is empty, and repeated rows are turns of their own. Rows without a conv_id are in
    no conversation and left out. A conversation of more than about ``part_bytes`` goes on in rows
    with rising ``part``. It is written as a stream, so its length needs no memory. The parts of a
    conversation follow one another in one partition.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = (turns.filter("conv_id is not null")
            .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return rows.select("conv_id", "role", "text").mapInArrow(
        _format(part_bytes), f"conv_id {kind}, part int, text string, loss array<struct<start: bigint, end: bigint>>")
