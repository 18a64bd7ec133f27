"""Scan documents for licenses with ordered signature rules.

A rule runs only on documents that hold its keyword. Where detections overlap, the rule of higher
priority decides: a detection that lies inside one already accepted is dropped, so that "gpl" inside
"licensed under the gpl version 3" adds nothing. A few plain phrases always count.

Words are letters, digits and non-ASCII characters, without regard to A-Z case. A null text is
empty. Each document is read as a whole, and none is shuffled. Repeated rows are scanned one by one,
other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from surgeline.llm.columns import _LOWER, ALNUM, Block, blocks, find_words
from surgeline.llm.license_rules import RESERVED, Rule, all_rules, phrase_patterns

RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, detections array<struct<label: string, first: long, end: long>>"
)
_DETECTIONS = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64())]))


def _holders(data: bytes, block: Block, keyword: bytes) -> set[int]:
    """The block's documents that hold a keyword."""
    rows, at = set(), data.find(keyword)
    while at >= 0:
        row = int(np.searchsorted(block.offsets, at, "right")) - 1
        if at + len(keyword) <= block.offsets[row + 1]:
            rows.add(row)
            at = data.find(keyword, int(block.offsets[row + 1]))
        else:
            at = data.find(keyword, at + 1)
    return rows


def detect(text: bytes, rules: list[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections in a lower-case text after suppression; ``rules`` are in order of priority."""
    kept: list[tuple[int, int, Rule]] = []
    for rule in rules:
        found = [m.span() for m in rule.pattern.finditer(text)]
        if found and kept:
            # With spans in order, those that start no later reach at most this far.
            starts, ends = np.array(sorted((s, e) for s, e, _ in kept)).T
            reach = np.maximum.accumulate(ends)
            at = np.searchsorted(starts, [s for s, _ in found], "right") - 1
            found = [(s, e) for (s, e), i in zip(found, at.tolist(), strict=True) if i < 0 or reach[i] < e]
        kept += [(s, e, rule) for s, e in found]
    return sorted(kept, key=lambda d: d[:2])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_keyword = defaultdict(list)
    for rule in all_rules():
        by_keyword[rule.keyword].append(rule)
    phrases = phrase_patterns()
    for batch in batches:
        out = []
        for block in blocks(batch.column("text"), 1 << 20):
            words, data = find_words(block, ALNUM), _LOWER[block.data].tobytes()
            holders = {k: _holders(data, block, k) for k in {*by_keyword, *(k for _, k, _ in phrases)}}
            active = defaultdict(list)
            for keyword, rows in holders.items():
                for row in rows:
                    active[row] += by_keyword.get(keyword, [])
            for row, n in enumerate(words.counts.tolist()):
                if row not in active:
                    out.append((n, 0, None, None, "", "", 0.0, []))
                    continue
                a, b = int(block.offsets[row]), int(block.offsets[row + 1])
                text, starts = data[a:b], words.starts[words.offsets[row] : words.offsets[row + 1]] - a
                base = [(m.start(), m.end(), label) for label, k, p in phrases if row in holders[k] for m in p.finditer(text)]
                found = detect(text, sorted(active[row], key=lambda r: r.priority))
                if base or any(r.label != RESERVED for _, _, r in found):
                    found = [d for d in found if d[2].label != RESERVED]
                places = np.searchsorted(starts, [s for s, _, _ in base]).tolist()
                spans = sorted({(s, e, label) for s, e, label in base} | {(s, e, r.label) for s, e, r in found})
                firsts, ends = (np.searchsorted(starts, [s[i] for s in spans]).tolist() for i in (0, 1))
                out.append((
                    n, len(base), min(places, default=None), max(places, default=None), ",".join(sorted({x[2] for x in base})),
                    ",".join(sorted({x[2] for x in spans})), max([0.7] * bool(base) + [r.certainty for _, _, r in found], default=0.0),
                    [{"label": x[2], "first": f, "end": e} for x, f, e in zip(spans, firsts, ends, strict=True)],
                ))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _DETECTIONS]
        columns = zip(*out, strict=True) if out else [[]] * len(kinds)
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For each document: its words, the places and labels of the plain phrases, and all labels.

    ``labels`` holds the labels of phrases and rules, ``score`` is the certainty of the surest
    detection, and ``detections`` lists label, first word and the word after the last.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan, RESULT)
