"""Texts as numbers: each word's rank in the exact frequency table of a corpus.

The table has a row for every different word and grows with the vocabulary, so it stays in Spark.
Texts meet it in chunks: a chunk lists its different words once, only these are joined with the
table, and the chunk's words then point into the list of their ranks.

Words are told apart by 64-bit hashes, without regard to A-Z case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import SPACED, blocks, find_words, hash_words
from surgeline.llm.tables import written
from surgeline.sources.reports import bounded_broadcast

#: Words after which a chunk is complete.
CHUNK_WORDS = 1 << 21
#: Words that occur up to this often are many, so they are numbered in groups.
COMMON, GROUPS = 16, 4096
#: A place among a chunk's words and a rank are sorted as one number, whose lower bits hold the rank.
RANK_BITS = 36

CHUNKS = "chunk long, places binary, ids array<long>, sizes array<int>, words array<long>, counts array<long>"


@dataclass
class Frequencies:
    """How often the words of each rank occur.

    Words of equal count have consecutive ranks, so it is enough to know where the count changes:
    ``ranks`` there, and how many occurrences the words ``before`` them have. One more word, which
    occurs once, stands for all that the corpus doesn't hold.
    """

    ranks: np.ndarray
    before: np.ndarray

    @property
    def unseen(self) -> int:
        """The rank of words that are not in the table."""
        return int(self.ranks[-1]) - 1

    def preceding(self, rank: np.ndarray) -> np.ndarray:
        """Occurrences of the words before each rank."""
        return np.interp(rank, self.ranks, self.before)

    def occurrences(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of the words from rank ``first`` to ``end`` (exclusive)."""
        return self.preceding(end) - self.preceding(first)


def _lists(arrays: list[np.ndarray | pa.Array]) -> list[pa.Array]:
    """Each array as a column with one row."""
    return [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a if isinstance(a, pa.Array) else pa.array(a)) for a in arrays]


def _packed(places: np.ndarray) -> bytes:
    """Compressed numbers, by their first, second, third and fourth bytes."""
    return pa.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that were packed."""
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, hashes, sizes, ids = TaskContext.get().partitionId() << 32, [], [], []

    def chunk() -> pa.RecordBatch:
        words, places, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        lists = _lists([pa.concat_arrays(ids), np.concatenate(sizes), words.view(np.int64), counts.astype(np.int64)])
        names = ["chunk", "places", "ids", "sizes", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([_packed(places)], pa.binary()), *lists], names)

    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, SPACED)
            hashes.append(hash_words(block, words))
            sizes.append(words.counts.astype(np.int32))
            ids.append(batch.column("doc_id").slice(block.first, block.last - block.first))
            if sum(map(len, hashes)) >= CHUNK_WORDS:
                yield chunk()
                number, hashes, sizes, ids = number + 1, [], [], []
    if ids:
        yield chunk()


def cut_chunks(docs: DataFrame) -> DataFrame:
    """The documents in chunks: their ids and numbers of words, and each word's place among the chunk's different words."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return written(texts.mapInArrow(_chunk_batches, CHUNKS), "text-chunks")


def rank_words(chunks: DataFrame) -> tuple[DataFrame, Frequencies]:
    """(word, n, rank) for all different words, the most frequent first, and the frequencies by rank."""
    pairs = chunks.select(F.explode(F.arrays_zip("words", "counts")).alias("w"))
    group = F.when(F.col("n") <= COMMON, F.pmod("word", F.lit(GROUPS))).otherwise(0).cast("int")
    counted = pairs.groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("n")).withColumn("group", group)
    counted = written(counted, "word-counts")
    groups = counted.groupBy("n", "group").agg(F.count("*").alias("size")).toArrow()
    groups = groups.sort_by([("n", "descending"), ("group", "ascending")])
    n, size = (groups[c].to_numpy().astype(np.int64) for c in ("n", "size"))
    ends = np.cumsum(size)
    firsts = pa.table({"n": groups["n"], "group": groups["group"], "first": pa.array(ends - size, pa.int64())})
    firsts = bounded_broadcast(counted.sparkSession.createDataFrame(firsts), len(n))
    own = F.expr("row_number() over (partition by n, group order by word)")
    table = counted.withColumn("own", own).join(firsts, ["n", "group"]).select("word", "n", (F.col("first") + F.col("own") - 1).alias("rank"))
    last = np.flatnonzero(np.append(n[1:] != n[:-1], True)) if len(n) else np.zeros(0, np.int64)
    total = np.cumsum(n * size)[last]
    known, seen = (int(x[-1]) if len(x) else 0 for x in (ends, total))
    return written(table, "word-ranks"), Frequencies(np.concatenate(([0], ends[last], [known + 1])), np.concatenate(([0], total, [seen + 1])))


def look_up(chunks: DataFrame, table: DataFrame, unseen: int) -> DataFrame:
    """The chunks with ``ranks`` in place of their different words."""
    words = chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(table.select("word", "rank"), "word", "left")
    one = F.shiftleft(F.col("place").cast("long"), RANK_BITS) + F.coalesce("rank", F.lit(unseen))
    ranks = words.select("chunk", one.alias("one")).groupBy("chunk").agg(F.sort_array(F.collect_list("one")).alias("ranks"))
    ranks = ranks.withColumn("ranks", F.transform("ranks", lambda x: x.bitwiseAND(F.lit((1 << RANK_BITS) - 1))))
    held = chunks.select("chunk", "ids", "sizes", "places").join(ranks, "chunk", "left")
    return written(held.withColumn("ranks", F.coalesce("ranks", F.array().cast("array<long>"))), "ranked-chunks")
