"""Find and remove benchmark passages in training documents.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window; an item of fewer
words is one window. Words are letters, digits and non-ASCII characters, without regard to
A-Z case. The hashes of all windows are broadcast, documents are scanned with rolling hashes,
and each hit is confirmed by comparing the words themselves. Documents are never shuffled.

The broadcast is bounded: windows come in parts of at most ``PART_WINDOWS``, and a benchmark
with more parts costs one more pass for each, over documents written in between. Repeated rows
are judged one by one, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import _LOWER, ALNUM, Block, Words, blocks, find_words, hash_windows, hash_words
from surgeline.llm.tables import written

WINDOW = 10
PART_WINDOWS = 1_000_000

FOUND = "struct<n_words: long, items: array<string>, hits: array<struct<first: long, end: long, from: long, to: long>>>"
_FOUND = pa.struct([
    ("n_words", pa.int64()), ("items", pa.list_(pa.string())),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("from", pa.int64()), ("to", pa.int64())]))),
])


def _spelled(block: Block, words: Words, first: int, length: int) -> str:
    """Words ``first`` and on, in lower case with one space between."""
    ends = zip(words.starts[first : first + length].tolist(), words.ends[first : first + length].tolist(), strict=True)
    return b" ".join(_LOWER[block.data[s:e]].tobytes() for s, e in ends).decode()


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch.column("item").to_pylist(), []
            for block in blocks(batch.column("text")):
                words = find_words(block, ALNUM)
                hashes = hash_words(block, words).view(np.uint64)
                for i, (a, n) in enumerate(zip(words.offsets.tolist(), words.counts.tolist(), strict=False)):
                    length = min(n, window)
                    if length:
                        found = hash_windows(hashes[a : a + n], length).view(np.int64).tolist()
                        rows += [(items[block.first + i], length, h, _spelled(block, words, a + k, length)) for k, h in enumerate(found)]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item", "length", "hash", "words"])

    return run


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each different window: its length, hash and words, and the ids of the items that hold it.

    A null text has no window; a null item_id counts as an empty one.
    """
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    rows = named.mapInArrow(_item_windows(window), "item string, length int, hash long, words string")
    return rows.groupBy("length", "hash", "words").agg(F.collect_set("item").alias("items"))


class WindowIndex:
    """One part of the windows, ready to scan blocks of documents."""

    def __init__(self, table: pa.Table):
        lengths, hashes = table["length"].to_numpy(), table["hash"].to_numpy().view(np.uint64)
        self.items = table["items"].to_pylist()
        self.places = {(w, n): i for i, (w, n) in enumerate(zip(table["words"].to_pylist(), lengths.tolist(), strict=True))}
        self.by_length = {}
        for n in np.unique(lengths).tolist():
            own = np.unique(hashes[lengths == n])
            maybe = np.zeros(1 << 20, bool)
            maybe[own >> np.uint64(44)] = True
            self.by_length[n] = own, maybe

    def hits(self, block: Block, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) for every place in the block where a window stands."""
        hashes, left = hash_words(block, words), words.left()
        for n, (own, maybe) in self.by_length.items():
            found = hash_windows(hashes, n)
            at = np.flatnonzero(maybe[found >> np.uint64(44)] & (left[: len(found)] >= n))
            near = np.minimum(np.searchsorted(own, found[at]), len(own) - 1)
            for i in at[own[near] == found[at]].tolist():
                place = self.places.get((_spelled(block, words, i, n), n))
                if place is not None:
                    yield i, n, self.items[place]


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ranges that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _scan(part, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(part.value)
        for batch in batches:
            texts, before, out = batch.column("text"), batch.column("found").to_pylist(), []
            for block in blocks(texts):
                words, ranges, items = find_words(block, ALNUM), {}, {}
                for i, n, names in index.hits(block, words):
                    row = int(np.searchsorted(words.offsets, i, "right")) - 1
                    ranges.setdefault(row, []).append((i - int(words.offsets[row]), i - int(words.offsets[row]) + n))
                    items.setdefault(row, set()).update(names)
                for row, n in enumerate(words.counts.tolist()):
                    old = before[block.first + row]
                    own = ranges.get(row, []) + [(h["first"], h["end"]) for h in old["hits"]]
                    hits, text = [], block.text(row) if own else b""
                    for a, b in _joined(own):
                        s, e = words.starts[words.offsets[row] + a] - block.offsets[row], words.ends[words.offsets[row] + b - 1] - block.offsets[row]
                        start = len(text[:s].decode())
                        hits.append({"first": a, "end": b, "from": start, "to": start + len(text[s:e].decode())})
                    out.append({"n_words": n, "items": sorted(items.get(row, set()) | set(old["items"])), "hits": hits})
            columns = [batch.column("doc"), *([texts] if keep_text else []), pa.array(out, _FOUND)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", *(["text"] if keep_text else []), "found"])

    return run


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """For every document: ``doc`` (a struct of its columns but text), ``text`` if asked for, and ``found``.

    ``found`` has the number of words, the ids of the items with a window in the text, and the hit
    words as ranges of words (first, end) and of characters (from, to). A null text has no words.
    """
    spark = docs.sparkSession
    windows = written(item_windows(benchmark, window), "benchmark-windows")
    parts = max(1, -(-windows.count() // PART_WINDOWS))
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).alias("none")]
    nothing = F.from_json(F.lit('{"n_words": 0, "items": [], "hits": []}'), FOUND)
    out = docs.select(F.struct(*others).alias("doc"), "text", nothing.alias("found"))
    for k in range(parts):
        part = windows.where(F.pmod("hash", F.lit(parts)) == k).toArrow()
        text = keep_text or k < parts - 1
        schema = out.schema if text else out.select("doc", "found").schema
        out = out.mapInArrow(_scan(spark.sparkContext.broadcast(part), text), schema)
        if k < parts - 1:  # so that a task never holds two parts at once
            out = written(out, "benchmark-part")
    return out


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, a digest of the item ids, and whether the document is contaminated."""
    found, items = find_overlap(docs.select("doc_id", "text"), benchmark, window), F.col("found.items")
    hit = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["first"])
    return found.select(
        "doc.doc_id", "found.n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"),
    )


def _without(text: Column, hits: Column) -> Column:
    """The text without its hit characters."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at"))
    done = F.aggregate(
        hits,
        start,
        lambda x, h: F.struct(F.concat(x["kept"], F.substr(text, x["at"] + 1, h["from"] - x["at"])).alias("kept"), h["to"].alias("at")),
        lambda x: F.concat(x["kept"], F.substr(text, x["at"] + 1)),
    )
    return F.when(F.size(hits) > 0, done).otherwise(text)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    ``remove`` is "documents" to drop every document that holds one, or "spans" to cut out
    the words that lie in a window and keep the rest.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = find_overlap(docs, benchmark, window, keep_text=True)
    if remove == "documents":
        found = found.where(F.size("found.hits") == 0)
    columns = [_without(F.col("text"), F.col("found.hits")).alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return found.select(*columns)
