"""How often words occur in a corpus, as a table over hash buckets with a fixed size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import SPACED, blocks, find_words, hash_words


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _count_batches(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                np.add.at(counts, buckets(hash_words(block, find_words(block, SPACED)), bits), 1)
        used = np.flatnonzero(counts)
        for at in range(0, len(used), 1 << 16):
            part = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts[part])], ["bucket", "n"])

    return run


def word_counts(docs: DataFrame, bits: int) -> np.ndarray:
    """Occurrences of all words by hash bucket, over all documents; 2**bits numbers."""
    rows = docs.select("text").mapInArrow(_count_batches(bits), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts
