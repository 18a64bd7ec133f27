"""Format conversations as training text, with a mask over what the assistant says.

A turn becomes ``<turn>``, the role, a line break, the text, a line break and ``</turn>``, and each
turn ends its line. Where a text holds one of the two markers itself, a backslash goes before it,
and before any backslashes already there, so a reader can tell them apart and take it off again. In
a role, a backslash also goes before backslashes and ``<``, and a line break becomes ``\\n``. A null text or role is empty.

The text of a batch is put together column-wise: the lengths of all segments give their offsets, and
every segment is copied to its place in one buffer, which then becomes the Arrow column.

A conversation comes in parts of consecutive turns, in order. So one that holds a large share of all
rows is formatted by many tasks, and none has to hold it whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from surgeline.llm.turns import in_order

OPEN, CLOSE = "<turn>", "</turn>"
LEARNED_ROLE = "assistant"

_MARKER = r"(\\*</?turn>)"
_ESCAPED = re.compile(r"\\(\\*</?turn>)")

#: ``formatted`` is the text of the part; ``loss`` has the byte ranges of assistant texts in it.
PARTS = "conv_id long, shard int, part int, n_turns long, formatted string, loss array<struct<from: long, to: long>>"
_LOSS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def _filled(column: pa.Array) -> pa.Array:
    return pc.fill_null(column.cast(pa.large_string()), "")


def assemble(segments: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join string columns of equal length row by row: one buffer, and the offset of every segment in it."""
    n, width = len(segments[0]), len(segments)
    sources, starts, lengths = [], np.zeros((n, width), np.int64), np.zeros((n, width), np.int64)
    for k, column in enumerate(segments):
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
        data = column.buffers()[2]
        sources.append(np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8))
        starts[:, k], lengths[:, k] = at[:-1], np.diff(at)
    offsets = np.concatenate(([0], np.cumsum(lengths.ravel())))
    out = np.empty(offsets[-1], np.uint8)
    for k, source in enumerate(sources):
        size = lengths[:, k]
        before = np.cumsum(size) - size
        inside = np.arange(size.sum()) - np.repeat(before, size)
        out[np.repeat(offsets[:-1].reshape(n, width)[:, k], size) + inside] = source[np.repeat(starts[:, k], size) + inside]
    return out, offsets


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, part = TaskContext.get().partitionId(), 0
    for batch in batches:
        n, conv = batch.num_rows, batch.column("conv_id")
        if not n:
            continue
        role, text = _filled(batch.column("role")), _filled(batch.column("text"))
        escaped = pc.replace_substring(pc.replace_substring_regex(role, r"([\\<])", r"\\\1"), "\n", "\\n")
        marked = pc.replace_substring_regex(text, _MARKER, r"\\\1")
        head, line, tail = (pa.array([s] * n, pa.large_string()) for s in (OPEN, "\n", f"\n{CLOSE}\n"))
        data, offsets = assemble([head, escaped, line, marked, tail])
        ids = pc.fill_null(conv, 0).to_numpy(zero_copy_only=False)
        missing = conv.is_null().to_numpy(zero_copy_only=False)
        firsts = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1]))))
        ends = np.append(firsts[1:], n)
        formatted = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets[np.append(firsts, n) * 5].tobytes()), pa.py_buffer(data))
        learned = pc.equal(role, LEARNED_ROLE).to_numpy(zero_copy_only=False)
        loss = [
            [{"from": int(offsets[5 * i + 3] - offsets[5 * a]), "to": int(offsets[5 * i + 4] - offsets[5 * a])} for i in range(a, b) if learned[i]]
            for a, b in zip(firsts.tolist(), ends.tolist(), strict=True)
        ]
        m = len(firsts)
        columns = [conv.take(pa.array(firsts)), pa.array([shard] * m, pa.int32()), pa.array(range(part, part + m), pa.int32())]
        columns += [pa.array(ends - firsts, pa.int64()), formatted.cast(pa.string()), pa.array(loss, _LOSS)]
        part += m
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "shard", "part", "n_turns", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Parts of formatted conversations; ordered by (shard, part), those of one give its whole text.

    Turns are ordered by turn, null first; equal ones by role and text. Repeated rows are turns of their own,
    other columns are ignored, and an empty table gives no parts.
    """
    return in_order(turns).mapInArrow(_format_batches, PARTS)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted part."""
    out = []
    for turn in re.split(r"(?<!\\)</turn>\n", formatted)[:-1]:
        role, _, text = turn.removeprefix(OPEN).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        out.append((role, unescape(text.removesuffix("\n"))))
    return out


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose parts come in order; only the running digests are kept between parts."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = None, None

    def row() -> list:
        return [current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if current != (part["conv_id"],):
                done += [row()] if current else []
                current, state = (part["conv_id"],), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(part["formatted"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            data = part["formatted"].encode()
            for span in part["loss"]:
                text = unescape(data[span["from"] : span["to"]].decode())
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(part["formatted"])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row(), kinds, strict=True)], names)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back, and sum up each: turns, digests of all and of learned text, lengths."""
    kind = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "shard", "part").mapInArrow(_digest_batches, kind)
