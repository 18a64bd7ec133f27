"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then user and assistant turns by turns,
ending with an assistant turn. Each turn is kept, given the role that is due, or deleted; an empty user or
assistant turn may be inserted anywhere. Blank and repeated turns must go, and a turn that breaks off
costs more to keep. Among the cheapest edits, those whose initials come first in ASCII order are taken.

The edits follow from a table of costs: for each state of the role pattern, what the rest of the
conversation costs at least. Less its smallest entry, this vector takes few values only, so the step from
one vector to another over each possible block of ``BLOCK`` turns is computed beforehand. A conversation is
read from its end block by block, one lookup each, and the vector after each part is noted. Then the parts
are expanded from the front: the vectors inside a part are found again turn by turn, and show at every turn
which edits are still cheapest, so ties are settled in reading order.

No task holds a conversation: it goes through both passes in parts of at most ``PART_TURNS`` turns, with one
vector or state carried from part to part. An empty table gives an empty result. A null role or text counts
as empty, a null turn comes first, and repeated rows are turns of their own, which the repair deletes.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.tables import written
from surgeline.llm.turns import in_order

BLOCK = 4
PART_BITS = 12
PART_TURNS = 1 << PART_BITS

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# A turn as one letter: the initial of its role, or o for any other role; in upper case if the text breaks
# off; x if the turn must go.
SYMBOLS = "suaoSUAOx"
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_AFTER_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_NAMES = {USER: "user", ASSISTANT: "assistant"}

_WHITE = " \t\n\x0b\x0c\r"

#: One row per edit, in order within its conversation. ``turn``, ``old_role`` and ``fault`` tell of the turn as
#: it was, and are null for an inserted one; ``role`` and ``text`` are null for a deleted one.
EDITS = "conv_id long, edit string, turn long, old_role string, fault string, role string, text string"
_EDIT_FIELDS = [("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64())]
_EDIT_FIELDS += [(name, pa.string()) for name in ("old_role", "fault", "role", "text")]


def _choices(after: tuple[int, ...], symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: (edit, next state, cost of it and of all that follows)."""
    out = [("D", state, DELETE_COST + after[state])]
    if symbol != "x":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        kept = _KEEP.get(symbol.lower(), {}).get(state)
        if kept is not None:
            out.append(("K", kept, extra + after[kept]))
        out.append(("R", _DUE[state], REROLE_COST + extra + after[_DUE[state]]))
    return out


def _best(after: tuple[int, ...], symbol: str) -> list[tuple[int, str, int]]:
    """For each state before a turn: the least cost, the edits that come first among the cheapest, the next state."""
    found = {}
    for state in range(4):
        options, at = [], state
        for inserted in range(3):  # more insertions would only come back to a state seen before
            options += [(cost + INSERT_COST * inserted, "I" * inserted + edit, then) for edit, then, cost in _choices(after, symbol, at)]
            at = _DUE[at]
        found[state] = min(options)
    return [found[state] for state in range(4)]


@cache
def _tables() -> tuple[list[list[list[tuple[str, int]]]], list[list[int]], list[list[int]]]:
    """Edits and next state by (vector, symbol, state); the vector before by (vector, symbol) and (vector, block)."""
    vectors, edits, before = {_AFTER_END: 0}, [], []
    for vector in (known := [_AFTER_END]):
        best = [_best(vector, symbol) for symbol in SYMBOLS]
        edits.append([[(done, then) for _, done, then in row] for row in best])
        before.append([])
        for row in best:
            least = min(cost for cost, _, _ in row)
            reached = tuple(cost - least for cost, _, _ in row)
            if reached not in vectors:
                vectors[reached] = len(known)
                known.append(reached)
            before[-1].append(vectors[reached])
    step = np.array(before, np.int32)
    block = step
    for _ in range(BLOCK - 1):
        block = step[block].transpose(0, 2, 1).reshape(len(step), -1)
    return edits, before, block.tolist()


def _digits(symbols: str) -> np.ndarray:
    return _DIGIT[np.frombuffer(symbols.encode(), np.uint8)]


_DIGIT = np.zeros(128, np.int64)
_DIGIT[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))


def vector_before(vector: int, symbols: str) -> int:
    """The cost vector before some turns, from the one after them."""
    _, by_turn, by_block = _tables()
    digits = _digits(symbols)
    odd = len(digits) % BLOCK
    blocks = digits[odd:].reshape(-1, BLOCK) @ len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1)
    for block in blocks[::-1].tolist():
        vector = by_block[vector][block]
    for digit in digits[:odd][::-1].tolist():
        vector = by_turn[vector][digit]
    return vector


def trace(vector: int, symbols: str, state: int) -> tuple[list[str], int]:
    """The edits of each turn, with insertions before it, and the state after them all."""
    edits, by_turn, _ = _tables()
    digits, after = _digits(symbols).tolist(), []
    for digit in reversed(digits):
        after.append(vector)
        vector = by_turn[vector][digit]
    out = []
    for digit, vector in zip(digits, reversed(after), strict=True):
        done, state = edits[vector][digit][state]
        out.append(done)
    return out, state


def _last_char(text: Column) -> Column:
    """The last character of a text that is not white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(_WHITE)), F.lit(1))


def _parts(ordered: DataFrame) -> DataFrame:
    """The turns of each part of a conversation as symbols (columns conv_id, part, symbols).

    A turn is a repetition if its role and text came before in the conversation. Only the first place of
    what occurs more than once is joined, so one text may make up most of a conversation.
    """
    last, initial = _last_char(F.col("text")), F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    key = F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))
    symbol = F.when(last == "", "x").when(last.isin(".", "!", "?"), kind).otherwise(F.upper(kind))
    rows = ordered.select("conv_id", "place", key.alias("key"), symbol.alias("symbol"))
    firsts = rows.groupBy("conv_id", "key").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select(F.col("conv_id").alias("in"), F.col("key").alias("of"), "first")
    joined = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("in")) & (F.col("key") == F.col("of")), "left")
    marked = F.struct("place", F.when(F.col("place") > F.col("first"), "x").otherwise(F.col("symbol")).alias("symbol"))
    parts = joined.groupBy("conv_id", _part().alias("part")).agg(F.sort_array(F.collect_list(marked)).alias("turns"))
    return parts.select("conv_id", "part", F.array_join("turns.symbol", "").alias("symbols"))


def _part() -> Column:
    return F.shiftright("place", PART_BITS)


def _note_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each part the cost vector after it; the parts of a conversation come last first."""
    current, vector = None, 0
    for batch in batches:
        after = []
        for conv, symbols in zip(batch.column("conv_id").to_pylist(), batch.column("symbols").to_pylist(), strict=True):
            if current != (conv,):
                current, vector = (conv,), 0
            after.append(vector)
            vector = vector_before(vector, symbols)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after, pa.int32())], [*batch.schema.names, "after"])


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits to conversations that come in order, each part's symbols before its turns."""
    current, state, due = None, START, iter(())
    faults = {"x": None, **dict.fromkeys("SUAO", TRUNCATED)}

    def ending() -> list[tuple]:
        """An assistant turn, if the conversation ends with a user turn."""
        return [(current[0], "I", None, None, None, _NAMES[ASSISTANT], "")] if state == USER else []

    for batch in batches:
        out = []
        for conv, symbols, after, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if symbols is not None:
                if current != (conv,):
                    out += ending()
                    current, state = (conv,), START
                at = state
                steps, state = trace(after, symbols, state)
                due = zip(symbols, steps, strict=True)
                continue
            symbol, steps = next(due)
            for edit in steps[:-1]:
                at = _DUE[at]
                out.append((conv, edit, None, None, None, _NAMES[at], ""))
            fault = (DUPLICATE if text.strip(_WHITE) else BLANK) if symbol == "x" else faults.get(symbol)
            edit = steps[-1]
            if edit == "D":
                out.append((conv, edit, turn, role, fault, None, None))
            else:
                at = _DUE[at] if edit == "R" else _KEEP[symbol.lower()][at]
                out.append((conv, edit, turn, role, fault, role if edit == "K" else _NAMES[at], text))
        if out:
            yield _table(out, _EDIT_FIELDS)
    if current and (out := ending()):
        yield _table(out, _EDIT_FIELDS)


def _table(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits for all conversations, one row each (see ``EDITS``).

    ``turns`` has conv_id, turn, role and text. The rows without edit ``D`` are the repaired conversations.
    Each conversation lies whole and in order in one partition of the result.
    """
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = written(in_order(filled).withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    parts = _parts(ordered).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("part"))
    parts = parts.mapInArrow(_note_vectors, "conv_id long, part long, symbols string, after int")
    rows = ordered.withColumn("part", _part()).unionByName(parts, allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
    return rows.select("conv_id", "symbols", "after", "turn", "role", "text").mapInArrow(_edit_turns, EDITS)


_SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_SUMMARY_FIELDS = [(c.split()[0], {"long": pa.int64(), "string": pa.string()}[c.split()[1]]) for c in _SUMMARY.split(", ")]
_COSTS = {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


class _Summary:
    """Running figures of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest = None

    def add(self, edit: str, turn: int | None, old_role: str | None, fault: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += _COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if self.before is not None and (self.before, old_role[:1]) not in _LEGAL:
                self.illegal += 1
            self.before = old_role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
        if edit != "D":
            line = f"{role}:{text}"
            if self.digest is None:
                self.digest = hashlib.sha256(line.encode())
            else:
                self.digest.update(f"\n{line}".encode())

    def row(self, conv: int | None) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        digest = (self.digest or hashlib.sha256()).hexdigest()
        return (conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), digest)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, summary = None, None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current != (conv,):
                done += [summary.row(current[0])] if current else []
                current, summary = (conv,), _Summary()
            summary.add(*edit)
        if done:
            yield _table(done, _SUMMARY_FIELDS)
    if current:
        yield _table([summary.row(current[0])], _SUMMARY_FIELDS)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and how it was repaired.

    ``conversations`` lists the conv_ids to report on; one without any turn gets zeros and an empty audit.
    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose
    roles don't follow each other, and ``audit`` has the initials of the edits: Keep, Rerole, Delete, Insert.
    """
    found = repair(turns).mapInArrow(_sum_up, _SUMMARY).withColumnRenamed("conv_id", "repaired")
    listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = listed.join(found, F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    absent = dict(zip((name for name, _ in _SUMMARY_FIELDS), _Summary().row(None), strict=True))
    return joined.select("conv_id", *[F.coalesce(F.col(c), F.lit(absent[c])).alias(c) for c in found.columns[1:]])
