"""Tell the language of documents by their most frequent n-grams.

A language's profile lists its most frequent runs of one to three letters, most frequent first; a word's edge
counts as a letter, and runs never reach into the next word. A document is ranked in the same way. Its distance
to a language adds up how far each of its n-grams stands from its place in the profile, and a missing one counts
as far as can be. The nearest language is taken; of several, the first by name.

Profiles are counted over all documents given to ``learn_profiles``. Documents are ranked whole; long ones in
pieces, so that memory stays bounded.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and of a document that are compared with it.
PROFILE_GRAMS = 400
#: Most languages that get a profile: those with the most n-grams. It bounds what every task receives.
MOST_LANGUAGES = 1000
UNKNOWN = "und"

PIECE_CHARS = 1 << 20
_HELD_GRAMS = 1 << 20
_EDGE = 1  # stands for the edge of a word; no letter has this code
_CHAR_BITS = 21

Tally = tuple[np.ndarray, np.ndarray]  # n-grams as numbers, ascending, and how often each occurs


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _tally_piece(text: str) -> Tally:
    codes = np.frombuffer(unicodedata.normalize("NFC", text).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.concatenate(([False], _letters()[codes], [False]))
    padded = np.full(len(letter), _EDGE, np.int64)
    padded[1:-1][letter[1:-1]] = codes[letter[1:-1]]
    padded = padded[letter | np.concatenate(([True], letter[:-1]))]  # one edge between two words
    inside = padded != _EDGE
    pairs = (padded[:-1] << _CHAR_BITS) | padded[1:]
    triples = (pairs[:-1] << _CHAR_BITS) | padded[2:]
    return np.unique(np.concatenate((padded[inside], pairs[inside[:-1] | inside[1:]], triples[inside[1:-1]])), return_counts=True)


def _merge(tallies: list[Tally]) -> Tally:
    if len(tallies) == 1:
        return tallies[0]
    grams, place = np.unique(np.concatenate([g for g, _ in tallies]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in tallies]))
    return grams, counts


def tally(text: str) -> Tally:
    """The n-grams of a text and how often each occurs."""
    merged = None
    for at in range(0, max(1, len(text)), PIECE_CHARS):
        piece = _tally_piece(text[at : at + PIECE_CHARS])
        merged = piece if merged is None else _merge([merged, piece])
    return merged


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language; what a task has counted is given out once and whenever it grows large."""
    held: dict[str, Tally] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, (grams, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])
        held.clear()

    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            new = tally("\n".join(own))
            held[lang] = _merge([held[lang], new]) if lang in held else new
        if sum(len(grams) for grams, _ in held.values()) > _HELD_GRAMS:
            yield from counted()
    yield from counted()


@dataclass
class Profiles:
    """All profiles in one table, ordered by n-gram: its language (a position in ``langs``) and its rank there."""

    langs: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def nearest(self, found: Tally) -> tuple[str, float]:
        """The nearest language, and how much nearer it is than the next one (0: not at all, 1: no distance left)."""
        grams, counts = found
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = np.lexsort((grams, -counts))[:PROFILE_GRAMS]
        grams, counts = grams[top], counts[top]
        # N-grams that occur equally often share the middle of their places.
        first = np.flatnonzero(np.concatenate(([True], counts[1:] != counts[:-1])))
        last = np.append(first[1:], len(counts)) - 1
        places = np.repeat((first + last) / 2, last - first + 1)
        low, high = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        n = high - low
        hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        saved = PROFILE_GRAMS - np.abs(np.repeat(places, n) - self.ranks[hits])
        distance = len(grams) * PROFILE_GRAMS - np.bincount(self.owners[hits], saved, len(self.langs))
        best = int(np.argmin(distance))
        rest = np.delete(distance, best)
        second = rest.min() if len(rest) else len(grams) * PROFILE_GRAMS
        return self.langs[best], float(1 - distance[best] / second) if second > 0 else 0.0


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of the languages in ``docs`` (text, lang); rows without either are left out.

    Counts are added up in each task before they are shuffled, so a language may have any share of the rows.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_count_batches, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE_GRAMS)
    sizes = top.groupBy("lang").agg(F.sum("n").alias("size"), F.collect_list(F.struct("gram", "rank")).alias("profile"))
    rows = sorted(sizes.orderBy(F.desc("size"), "lang").limit(MOST_LANGUAGES).collect(), key=lambda row: row["lang"])
    entries = np.array([(gram, k, rank - 1) for k, row in enumerate(rows) for gram, rank in row["profile"]], np.int64).reshape(-1, 3)
    entries = entries[np.argsort(entries[:, 0], kind="stable")]
    return Profiles([row["lang"] for row in rows], *entries.T.copy())


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    The language is ``und``, with score 0, where a text is null or has no letter, or no language was learned.
    Repeated rows and ids are judged one by one, and an empty table gives an empty result. Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(tally(text.as_py() or "")) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double")
