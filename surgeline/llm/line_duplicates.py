"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words, without regard to A-Z case. It goes if an earlier line, by doc_id
and then by place in the text, has a Jaccard similarity of ``SIMILARITY`` percent or more. Only lines
without words always stay.

Lines with the same set are one node, so copies cost nothing. The join over the others is exact:

- The words of a line are ordered by rarity. Similar lines share a word among their first few, so
  only these are joined, without those that occur once in the whole corpus.
- Two lines that share such a word are compared if their lengths allow the similarity, if enough
  words can still follow its places in both lines, and if their sketches differ in few enough
  bits. None of these filters drops a similar pair.
- What remains is verified on the full sets, which are read from the texts again.

A line needs just one similar earlier line, so at first it is only compared with its nearest few.
Lines that match none of them, but have further candidates, are then compared with all lines that
share one of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import SPACED, Block, blocks, find_words, hash_words, mix
from surgeline.llm.tables import written
from surgeline.llm.vocabulary import buckets, word_counts
from surgeline.sources.reports import bounded_broadcast

SIMILARITY = 80
#: Candidates that a line is compared with at first, for each shared word.
NEAREST = 2
RARITY_BITS = 22
#: Lines with fewer different words have a sketch of 64 bits, which is enough for them; the others have one of 128.
SHORT = 64
#: Sets with rare words for each task that compares lines, at most on average.
TASK_SETS = 1 << 17
#: The table that says which lines are needed again for verifying has two to this power bits.
WANTED_BITS = 26

LINES = "doc_id long, line int, n int, sum_a long, sum_b long, sketch_a long, sketch_b long, rare array<int>"
_PAIR_BLOCK = 1 << 20
_SIZE = (1 << 32) - 1
_PLACE = np.dtype([("key", "i8"), ("place", "i4"), ("doc_id", "i8"), ("line", "i4"), ("sketch_a", "u8"), ("sketch_b", "u8"), ("open", "?")])


def _levels(counts: np.ndarray) -> np.ndarray:
    """Word counts on a scale of one byte; a count of one has a level of its own."""
    return np.minimum(255, np.rint(8 * np.log2(counts + 1.0))).astype(np.uint8)


def _line_words(block: Block, levels: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each line's different words, rarest first: their hashes, where each line starts, its document and its number."""
    words = find_words(block, SPACED)
    hashes, n = hash_words(block, words), len(words.starts)
    if not n:
        return hashes, *(np.zeros(0, np.int64) for _ in range(3))
    breaks = np.concatenate(([0], np.cumsum(block.data == 10)))
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    line = breaks[words.starts] - breaks[block.offsets[doc]]
    first = np.concatenate(([True], (doc[1:] != doc[:-1]) | (line[1:] != line[:-1])))
    place = np.cumsum(first) - 1
    rank = np.zeros(n, np.uint64) if levels is None else levels[buckets(hashes, RARITY_BITS)].astype(np.uint64)
    order = np.lexsort((hashes, rank, place)) if place[-1] >> 20 else np.argsort(place.astype(np.uint64) << np.uint64(44) | rank << np.uint64(36) | hashes >> np.uint64(28))
    place, hashes = place[order], hashes[order]
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (hashes[1:] != hashes[:-1])))
    place, hashes = place[new], hashes[new]
    starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return hashes, starts, doc[first], line[first]


def _lists(starts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """List offsets, and the positions that go into the lists: ``sizes`` from each of ``starts``."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return pa.array(offsets, pa.int32()), np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def _describe_lines(levels, similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, once = levels.value, _levels(np.ones(1))[0]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                hashes, starts, doc, line = _line_words(block, table)
                if not len(starts):
                    continue
                sizes = np.diff(np.append(starts, len(hashes)))
                sums = [np.add.reduceat(h, starts).view(np.int64) for h in (hashes, mix(hashes))]
                bits, upper = np.uint64(1) << (hashes & np.uint64(63)), hashes >> np.uint64(6) & np.uint64(1)
                sketches = [np.bitwise_xor.reduceat(bits * half, starts).view(np.int64) for half in (upper, np.uint64(1) - upper)]
                sketches[0][sizes < SHORT] ^= sketches[1][sizes < SHORT]
                sketches[1][sizes < SHORT] = 0
                prefix = sizes + (-similarity * sizes) // 100 + 1
                # One word more makes too large a difference to the shortest lines, so they have no near copies to look for.
                prefix[100 * sizes < similarity * (sizes + 1)] = 0
                offsets, at = _lists(starts, prefix)
                words = (hashes[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                # No other line has a word that occurs once, so its place stays empty.
                rare = pa.ListArray.from_arrays(offsets, pa.array(words, mask=table[buckets(hashes[at], RARITY_BITS)] == once))
                columns = [ids[block.first + doc], line.astype(np.int32), sizes.astype(np.int32), *sums, *sketches]
                names = ["doc_id", "line", "n", "sum_a", "sum_b", "sketch_a", "sketch_b", "rare"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), rare], names)

    return run


def describe_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """A row for every line with a word: its set's size, identity and sketch, and its rarest words."""
    shared = docs.sparkSession.sparkContext.broadcast(_levels(word_counts(docs, RARITY_BITS)))
    return written(docs.select("doc_id", "text").mapInArrow(_describe_lines(shared, similarity), LINES), "lines")


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """The same rows in larger tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _packed(rows: np.ndarray) -> bytes:
    """Compressed places, column by column and by the first, second, ... byte of each number."""
    planes = [np.ascontiguousarray(rows[c]).view(np.uint8).reshape(len(rows), -1).T.tobytes() for c in _PLACE.names]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` places that were packed."""
    rows, at = np.empty(n, _PLACE), 0
    planes = np.frombuffer(pa.decompress(data, n * _PLACE.itemsize, "zstd", asbytes=True), np.uint8)
    for name in _PLACE.names:
        size = _PLACE[name].itemsize
        rows[name] = np.ascontiguousarray(planes[at : at + n * size].reshape(size, n).T).view(_PLACE[name]).ravel()
        at += n * size
    return rows


def _pack_places(parts: int):
    """Places dealt out by word; those of one part go together, which takes half the bytes of single rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, 1 << 19):
            rows = np.empty(table.num_rows, _PLACE)
            for name in _PLACE.names:
                column = table[name].to_numpy()
                rows[name] = column.view(np.uint64) if name.startswith("sketch") else column
            part = (mix((rows["key"] >> 32).view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((rows["key"], part))
            rows, part = rows[order], part[order]
            starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            for own in np.split(np.arange(len(rows)), starts[1:]):
                columns = [pa.array([part[own[0]]], pa.int32()), pa.array([len(own)], pa.int32()), pa.array([_packed(rows[own])], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "n", "places"])

    return run


def _candidates(similarity: int, nearest: int | None):
    """Pairs of similar-looking lines among the places of some words, for each open line with earlier ones.

    The key of a place holds its word in the upper half and its line's size in the lower one. A line can only match lines of its word that are at least ``similarity`` percent as long, and
    these lie right before it. A task holds all places of its words, at about 50 bytes each.
    """
    names = ["doc_id", "line", "first_doc", "first_line", "more"]

    def compared(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        size = rows["key"] & _SIZE
        low = np.searchsorted(rows["key"], rows["key"] - size + (similarity * size + 99) // 100)
        opened, others = np.flatnonzero(rows["open"]), np.flatnonzero(~rows["open"])
        # An open line is compared with all rows before it, another one only with the open ones.
        for ys, xs in ((opened, np.arange(len(rows))), (others, opened)):
            yield from matched(rows, size, ys, xs, np.searchsorted(xs, low[ys]), np.searchsorted(xs, ys))

    def matched(rows, size, ys, xs, begin, end) -> Iterator[pa.RecordBatch]:
        """Compare each of the rows ``ys`` with its part of ``xs``, about ``_PAIR_BLOCK`` pairs at a time."""
        spans = np.cumsum(end - begin)
        at = 0
        while at < len(ys):
            stop = max(at + 1, int(np.searchsorted(spans, (spans[at - 1] if at else 0) + _PAIR_BLOCK, "right")))
            count = (end - begin)[at:stop]
            y = np.repeat(ys[at:stop], count)
            x = xs[np.arange(len(y)) - np.repeat(np.cumsum(count) - count - begin[at:stop], count)]
            both = size[x] + size[y]
            least = -(-similarity * both // (100 + similarity))
            px, py = rows["place"][x].astype(np.int64), rows["place"][y].astype(np.int64)
            fits = np.minimum(px, py) + np.minimum(size[x] - px, size[y] - py) >= least
            x, y, most = x[fits], y[fits], (both - 2 * least)[fits]
            a, b = (rows[k][x] ^ rows[k][y] for k in ("sketch_a", "sketch_b"))
            long = np.minimum(size[x], size[y]) >= SHORT
            apart = np.bitwise_count(np.where(long, a, a ^ b)).astype(np.int64) + np.bitwise_count(b) * long
            fits = apart <= most
            yield from emitted(rows[x[fits]], rows[y[fits]], apart[fits])
            at = stop

    def emitted(x: np.ndarray, y: np.ndarray, apart: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(x):
            return
        swap = (x["doc_id"] > y["doc_id"]) | (x["doc_id"] == y["doc_id"]) & (x["line"] > y["line"])
        first, last = np.where(swap, y, x), np.where(swap, x, y)
        first, last, apart = first[last["open"]], last[last["open"]], apart[last["open"]]
        more = np.zeros(len(first), bool)
        if nearest is not None and len(first):
            order = np.lexsort((apart, last["line"], last["doc_id"], last["key"]))
            first, last = first[order], last[order]
            own = np.concatenate(([True], (last["doc_id"][1:] != last["doc_id"][:-1]) | (last["line"][1:] != last["line"][:-1]) | (last["key"][1:] != last["key"][:-1])))
            starts = np.flatnonzero(own)
            sizes = np.diff(np.append(starts, len(last)))
            taken = np.arange(len(last)) - np.repeat(starts, sizes) < nearest
            more = np.repeat(sizes > nearest, sizes)[taken]
            first, last = first[taken], last[taken]
        columns = [last["doc_id"], last["line"], first["doc_id"], first["line"], more]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [_unpacked(data, n) for batch in batches for n, data in zip(batch["n"].to_pylist(), batch["places"].to_pylist(), strict=True)]
        if packed:
            rows = np.concatenate(packed)
            yield from compared(rows[np.argsort(rows["key"])])

    return run


def _compare(sets: DataFrame, similarity: int, nearest: int | None, open_lines: DataFrame | None = None) -> DataFrame:
    """Candidate pairs of lines; with ``open_lines``, only pairs whose later line is one of these."""
    is_open, n_sets = F.lit(True), sets.count()
    if open_lines is not None:
        marked = bounded_broadcast(open_lines.withColumn("is_open", F.lit(True)), open_lines.count())
        sets, is_open = sets.join(marked, ["doc_id", "line"], "left"), F.col("is_open").isNotNull()
    columns = ["doc_id", "line", "n", "sketch_a", "sketch_b", is_open.alias("open")]
    places = sets.select(*columns, F.posexplode("rare").alias("place", "word")).where("word is not null")
    if open_lines is not None:
        # Of the other lines, only those count that share a word with an open line and are about as long.
        words = written(places.where("open").groupBy("word").agg(F.min("n").alias("least"), F.max("n").alias("most")), "open-words")
        near_size = f"100 * n >= {similarity} * least and {similarity} * n <= 100 * most"
        places = places.join(bounded_broadcast(words, words.count()), "word").where(near_size)
    key = F.shiftleft(F.col("word").cast("long"), 32) + F.col("n")
    rows = places.select(key.alias("key"), "place", "doc_id", "line", "sketch_a", "sketch_b", "open")
    parts = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_sets // TASK_SETS)
    packed = rows.mapInArrow(_pack_places(parts), "part int, n int, places binary").repartitionById(parts, "part")
    pairs = packed.mapInArrow(_candidates(similarity, nearest), "doc_id long, line int, first_doc long, first_line int, more boolean")
    return written(pairs.groupBy("doc_id", "line", "first_doc", "first_line").agg(F.max("more").alias("more")), "line-candidates")


def _wanted_lines(block: Block, ids: np.ndarray, table: np.ndarray) -> Block:
    """The block with only the wanted lines' bytes, and all line breaks, so that lines keep their numbers."""
    breaks = block.data == 10
    ends = np.flatnonzero(breaks) + 1
    sizes = np.diff(np.searchsorted(ends, block.offsets, "right")) + 1
    doc = np.repeat(np.arange(len(sizes)), sizes)
    line = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    lengths = np.diff(np.sort(np.concatenate(([0], ends, block.offsets[1:]))))
    kept = np.repeat(_is_wanted(table, ids[block.first + doc], line), lengths) | breaks
    offsets = np.concatenate(([0], np.cumsum(kept)))[block.offsets]
    return Block(block.first, block.last, block.data[kept], offsets)


def _read_lines(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = wanted.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                block = _wanted_lines(block, ids, table)
                hashes, starts, doc, line = _line_words(block, None)
                own = ids[block.first + doc]
                at = np.flatnonzero(_is_wanted(table, own, line)) if len(starts) else []
                if len(at):
                    sizes = np.diff(np.append(starts, len(hashes)))
                    offsets, places = _lists(starts[at], sizes[at])
                    words = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)[places]))
                    yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(line[at].astype(np.int32)), words], ["doc_id", "line", "words"])

    return run


def _is_wanted(table: np.ndarray, doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    bucket = (doc_id * 1_000_003 + line) & ((1 << WANTED_BITS) - 1)
    return (table[bucket >> 3] >> (bucket & 7).astype(np.uint8) & 1).astype(bool)


def _verified(pairs: DataFrame, docs: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose full sets are similar enough.

    A bit table of fixed size names the lines to read from the texts; a few more may come along, which the joins leave out.
    """
    ends = pairs.select("doc_id", "line").unionByName(pairs.select(F.col("first_doc").alias("doc_id"), F.col("first_line").alias("line")))
    bucket = (F.expr(f"(doc_id % {1 << WANTED_BITS}) * 1000003 + line")).bitwiseAND(F.lit((1 << WANTED_BITS) - 1))
    wanted = np.zeros(1 << WANTED_BITS, bool)
    wanted[ends.select(bucket.cast("int").alias("bucket")).distinct().toArrow()["bucket"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted, bitorder="little"))
    lines = docs.select("doc_id", "text").mapInArrow(_read_lines(shared), "doc_id long, line int, words array<long>")
    lines = written(lines, "line-words")
    firsts = lines.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
    both = F.size(F.array_intersect("words", "first_words"))
    compared = lines.join(bounded_broadcast(pairs, pairs.count()), ["doc_id", "line"]).join(firsts, ["first_doc", "first_line"])
    compared = compared.select("doc_id", "line", both.alias("both"), (F.size("words") + F.size("first_words")).alias("sizes"))
    return compared.where(100 * F.col("both") >= similarity * (F.col("sizes") - F.col("both"))).select("doc_id", "line").distinct()


def repeated_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, line, exact) for each line that goes; lines count from 0.

    ``exact`` says that an earlier line has the same words. A null text has no lines, and the lines
    of a document without doc_id all stay. Rows with one doc_id must not differ in text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    lines = describe_lines(docs, similarity)
    same = ["sum_a", "sum_b", "n"]
    alike = [F.first(c).alias(c) for c in ("sketch_a", "sketch_b", "rare")]
    sets = lines.groupBy(*same).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"), *alike)
    sets = written(sets.select("first.*", *same, "copies", "sketch_a", "sketch_b", "rare"), "line-sets")
    near = _compare(sets, similarity, NEAREST)
    gone = written(_verified(near, docs, similarity), "near-lines")
    open_lines = near.groupBy("doc_id", "line").agg(F.max("more").alias("more")).where("more").join(gone, ["doc_id", "line"], "left_anti")
    open_lines = written(open_lines.select("doc_id", "line"), "open-lines")
    if not open_lines.isEmpty():
        rest = _compare(sets, similarity, None, open_lines).join(near, near.columns[:4], "left_anti")
        gone = gone.unionByName(_verified(written(rest, "line-candidates"), docs, similarity))
    # A copy of a line that goes is an exact repeat too, so only sets that occur more than once are looked up.
    repeated = sets.where("copies > 1").select(*same, F.struct("doc_id", "line").alias("first"))
    exact = lines.select("doc_id", "line", *same).join(repeated, same).where(F.struct("doc_id", "line") != F.col("first"))
    found = exact.select("doc_id", "line", F.lit(True).alias("exact")).unionByName(gone.select("doc_id", "line", F.lit(False).alias("exact")))
    return found.distinct()


def line_report(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """For each document: its lines, how many go, how many of these are exact repeats, and which go."""
    gone = repeated_lines(docs, similarity).groupBy("doc_id").agg(
        F.count("*").alias("n_removed"), F.count_if("exact").alias("n_exact"), F.sort_array(F.collect_list("line")).alias("removed_lines")
    )
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = F.when(F.octet_length("text") > 0, breaks + 1).otherwise(0).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), lines.alias("n_lines")).join(gone, "doc_id", "left")
    return counted.select(
        "doc_id", "n_lines", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_removed", "n_exact")),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without repeated lines, with all their columns."""
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_list("line").alias("gone"))
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("gone_from"), "left")
    lines = F.split("doc.text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))
