"""Encode documents to token ids and keep the ids as compressed byte planes.

Documents are dealt out by ranges of doc_id, so the files hold them in ascending order.
A chunk is a run of whole documents. Its ids are cut into blocks of ``BLOCK_IDS``; in each
block the lowest bytes of all ids are put side by side, then the next bytes, and so on.
Each such plane is compressed with zstandard on its own: the high bytes take few values
and shrink to little. Chunks are rows of a Parquet table, which Spark writes and reads in
any store; a second table, the index, says where each chunk starts in the whole sequence.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import fresh_dir
from surgeline.llm.columns import Block, blocks, find_pieces, hash_words

BLOCK_IDS = 1 << 16
#: A chunk is closed once it holds so many ids.
CHUNK_IDS = 1 << 19
#: Words whose ids a worker remembers; the store starts anew when it is full.
REMEMBERED = 1_000_000
#: The split rule under which a word's ids don't depend on its neighbours.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CHUNKS = (
    "shard int, chunk int, first_doc long, last_doc long, n_ids long, width int, "
    "doc_ids array<long>, lengths array<long>, planes array<binary>"
)


class Encoder:
    """Token ids of whole texts, equal to encoding each text with the tokenizer alone.

    A tokenizer that drops white space and case and splits by ``WORD_SPLIT`` encodes every word by
    itself, so each different word is encoded once and looked up afterwards. Other
    tokenizers, and texts that spell out a special token, are encoded text by text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        rules = json.loads(Path(path).read_text())
        self.tokenizer = Tokenizer.from_str(json.dumps(rules))
        self.special = [t["content"].encode() for t in rules.get("added_tokens", [])]
        split = ((rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        lower = {"type": "Lowercase"} in (rules.get("normalizer") or {}).get("normalizers", [])
        self.by_word = bool(self.special) and lower and split.get("pattern") == {"Regex": WORD_SPLIT} and bool(split.get("invert"))
        self.mark = rules["added_tokens"][0] if self.by_word else None
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, sorted
        self.places = np.zeros(0, np.int32)  # of each of them in ends
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)  # where each word's ids end; they start where those of the one before end

    def learn(self, words: list[str]) -> None:
        """Encode new words, a special token between each two, and keep their ids."""
        mark, most = self.mark["content"], 500
        for at in range(0, len(words), 40 * most):
            groups = [mark.join(words[i : min(i + most, at + 40 * most)]) + mark for i in range(at, min(at + 40 * most, len(words)), most)]
            encoded = self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)
            found = np.concatenate([np.asarray(e.ids, np.uint32) for e in encoded])
            marks = np.flatnonzero(found == self.mark["id"])
            kept, used = found[found != self.mark["id"]], int(self.ends[-1])
            while len(self.ids) < used + len(kept):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[used : used + len(kept)] = kept
            self.ends = np.concatenate([self.ends, used + marks - np.arange(len(marks))])

    def encode_words(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        words = find_pieces(block)
        hashes, first, which = np.unique(hash_words(block, words), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > REMEMBERED:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            data, known = block.data.tobytes(), len(self.ends)
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            self.learn([data[s:e].decode() for s, e in spans])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.places = np.insert(self.places, at[new], np.arange(known, len(self.ends), dtype=np.int32))
        places = self.places[np.searchsorted(self.hashes, hashes)][which]
        starts, ends = self.ends[places - 1], self.ends[places]
        sizes = ends - starts
        sums = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(starts - sums[:-1], sizes) + np.arange(sums[-1])]
        return ids, np.diff(sums[words.offsets])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block of documents: its first row, all ids, and the number of ids per document."""
        for block in blocks(texts, 1 << 20):
            data = block.data.tobytes() if self.special else b""
            if self.by_word and not any(s in data for s in self.special):
                yield block.first, *self.encode_words(block)
            else:
                found = [self.tokenizer.encode(block.text(i).decode(), add_special_tokens=False).ids for i in range(block.last - block.first)]
                lengths = np.fromiter(map(len, found), np.int64, len(found))
                yield block.first, np.concatenate([np.asarray(x, np.uint32) for x in found]), lengths


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps the words it knows from task to task."""
    return Encoder(path)


def to_planes(ids: np.ndarray, width: int, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """Compressed byte planes, lowest byte first, of each block of ids in turn."""
    pack = zstandard.ZstdCompressor(level=3).compress
    cut = (ids[i : i + block_ids] for i in range(0, len(ids), block_ids))
    return [pack(plane.tobytes()) for block in cut for plane in block.astype("<u4").view(np.uint8).reshape(-1, 4).T[:width]]


def from_planes(planes: list[bytes], width: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    out = []
    for i in range(0, len(planes), width):
        parts = [np.frombuffer(unpack(p), np.uint8) for p in planes[i : i + width]]
        ids = np.zeros((len(parts[0]), 4), np.uint8)
        for k, part in enumerate(parts):
            ids[:, k] = part
        out.append(ids.view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


@dataclass
class _Chunk:
    docs: list = field(default_factory=list)
    lengths: list = field(default_factory=list)
    ids: list = field(default_factory=list)
    n: int = 0

    def row(self, shard: int, chunk: int) -> dict:
        ids = np.concatenate(self.ids)
        width = max(1, (int(ids.max()).bit_length() + 7) // 8)
        known = [d for d in self.docs if d is not None]
        return {
            "shard": shard, "chunk": chunk, "first_doc": min(known, default=None), "last_doc": max(known, default=None), "n_ids": self.n,
            "width": width, "doc_ids": self.docs, "lengths": self.lengths, "planes": to_planes(ids, width),
        }


def _encode_batches(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, chunk, encoder = TaskContext.get().partitionId(), 0, _Chunk(), shared_encoder(path)
        kind = pa.schema([
            ("shard", pa.int32()), ("chunk", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_ids", pa.int64()),
            ("width", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
        ])
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, ids, lengths in encoder.encode(batch.column("text")):
                sums = np.concatenate(([0], np.cumsum(lengths)))
                ended = np.insert(ids, sums[1:], end_id)
                chunk.docs += doc_ids[first : first + len(lengths)]
                chunk.lengths += (lengths + 1).tolist()
                chunk.ids.append(ended)
                chunk.n += len(ended)
                if chunk.n >= CHUNK_IDS:
                    yield pa.RecordBatch.from_pylist([chunk.row(shard, number)], schema=kind)
                    number, chunk = number + 1, _Chunk()
        if chunk.n:
            yield pa.RecordBatch.from_pylist([chunk.row(shard, number)], schema=kind)

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode all documents and write their ids to ``path``, in ascending doc_id order.

    ``end_id`` follows each document. A null text is empty, a null doc_id comes first, and
    equal doc_ids stay next to each other. An empty table gives empty tables.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_batches(tokenizer, end_id), CHUNKS).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").select("shard", "chunk", "first_doc", "last_doc", "n_ids")
    # Shards are few, one per writing task, so their running total is a small window; chunks add up within their shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n")).withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    inside = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))
    chunks.join(shards.select("shard", "base"), "shard").withColumn("start", start).drop("base").write.parquet(f"{path}/index")


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, lengths = from_planes(row["planes"], row["width"]), np.asarray(row["lengths"], np.int64)
            offsets = np.concatenate(([0], np.cumsum(lengths)))
            data = memoryview(ids.tobytes())
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["shard"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                    pa.array(offsets[:-1], pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64()),
                ],
                ["doc_id", "shard", "chunk", "offset", "n_tokens", "ids_crc32"],
            )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold: doc_id, start, n_tokens and the CRC-32 of each document's ids."""
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").select("shard", "chunk", "width", "doc_ids", "lengths", "planes")
    found = chunks.mapInArrow(_read_chunks, "doc_id long, shard int, chunk int, offset long, n_tokens long, ids_crc32 long")
    index = spark.read.parquet(f"{path}/index").select("shard", "chunk", F.col("start").alias("chunk_start"))
    return found.join(index, ["shard", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write the documents' ids to a new folder under the shared output root and report what it holds."""
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer, end_id, path)
    return stored_documents(docs.sparkSession, path)
