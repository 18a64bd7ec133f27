"""Conversation repair against a search through all edits, one turn at a time."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgeline.llm import conversation_repair as repair

KIND = "conv_id long, turn long, role string, text string, part string, place string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(symbols: str) -> tuple[int, str]:
    """Least cost and first audit, trying every edit everywhere, from the last turn back."""
    after = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for one in reversed(symbols):
        late, direct = 3 if one.isupper() else 0, {}
        for before in after:
            options = [add(4, "D", after[before])]
            if one != "x":
                options += [add(late, "K", after[one.lower()])] if one.lower() in NEXT[before] else []
                options += [add(3 + late, "R", after[role]) for role in "ua" if role in NEXT[before]]
            direct[before] = min(options)
        after = direct
        for _ in range(4):
            after = {before: min(direct[before], add(3, "I", after["a" if before == "u" else "u"])) for before in after}
    return after[""]


def add(cost: int, edit: str, rest: tuple[int, str]) -> tuple[int, str]:
    return cost + rest[0], edit + rest[1]


@given(st.text(alphabet=repair.SYMBOLS, max_size=14), st.integers(0, 14))
@settings(max_examples=400, deadline=None)
def test_edits_are_the_cheapest_and_first(symbols, cut):
    """Read in two parts, as a long conversation is."""
    head, tail = symbols[:cut], symbols[cut:]
    middle = repair.vector_before(0, tail)
    first, state = repair.trace(middle, head, repair.START)
    second, state = repair.trace(0, tail, state)
    audit = "".join(first + second) + ("I" if state == repair.USER else "")
    assert state != repair.SYSTEM
    assert cheapest(symbols) == (cost(audit, symbols), audit)


def cost(audit: str, symbols: str) -> int:
    kept = [edit for edit in audit if edit != "I"]
    return sum({"K": 0, "R": 3, "D": 4, "I": 3}[e] for e in audit) + sum(3 for e, s in zip(kept, symbols, strict=True) if e != "D" and s.isupper())


def expected(turns: list[tuple]) -> tuple:
    """The report on one conversation, step by step. Turns are (turn, role, text) in order."""
    symbols, faults, seen = "", {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, role, text in turns:
        fault = None
        if not text.strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.strip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        kind = role[:1] if role[:1] in ("s", "u", "a") else "o"
        symbols += "x" if fault in ("blank", "duplicate") else kind.upper() if fault else kind
        if fault:
            faults[fault] += 1
    total, audit = cheapest(symbols)
    lines, before, left = [], "", list(turns)
    for edit in audit:
        turn = left.pop(0) if edit != "I" else None
        if edit == "D":
            continue
        role = turn[1] if edit == "K" else "assistant" if before == "u" else "user"
        before = role[:1]
        lines.append(f"{role}:{turn[2] if turn else ''}")
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, *faults.values(), illegal, total, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def turns():
    """Made-up conversations with the faults that the repair looks for, and one that spans several parts."""
    long = [(3, i, "user" if i % 2 else "assistant", f"Turn {i % 4000}" + ".," [i % 7 == 0]) for i in range(3 * repair.PART_TURNS)]
    return [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
        (1, 7, "user", "And then"), (1, 8, "tool", "42."), (2, None, "user", " \n"), (2, 5, "user", "So long" * 9000), (2, 5, "user", "So long" * 9000),
        (4, None, None, "No role."), (4, None, None, None), (None, 1, "assistant", "Who? "), (6, 1, "system", "Alone."), *long,
    ]


def test_report_on_odd_conversations(spark, turns):
    """Clashing column names, null keys, repeats, long texts, long conversations, and one without turns."""
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], KIND).repartition(5)
    listed = spark.createDataFrame([(c,) for c in {t[0] for t in turns} | {99}], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(table, listed).collect()}
    for conv in {t[0] for t in turns}:
        own = [(t, r or "", x or "") for c, t, r, x in turns if c == conv]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        assert found[conv] == expected(own), conv
    assert found[99] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], KIND)
    assert repair.repair(none).count() == repair.repair_report(none, none).count() == 0
