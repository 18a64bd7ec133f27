"""Near-duplicate documents by MinHash with tensored tables, confirmed on full shingle sets.

Two documents are linked if the sets of their word shingles have a Jaccard similarity of
``SIMILARITY`` percent or more; linked documents form groups, of which one stays.

- Documents with the same set are one node from the start, however many there are.
- A node has two collections of ``SIDE`` hashes, each from two minima. A table stands for
  each pair of one hash from either collection, so ``SIDE`` squared tables need only
  4 x ``SIDE`` minima. A pair of similarity s shares a table with probability
  (1 - (1 - s^2)^SIDE)^2: 0.9998 at 0.8. Hashes that one node alone has make no table.
- In each table all nodes are compared with its hub, the node that meets most others. That is
  one comparison a node instead of one a pair, and joins most true groups.
- What is left are nodes of one table in different groups. A node can't be linked to any of
  them if too few of its shingles occur elsewhere; this bound is exact and removes most.
- The nodes that it leaves form clusters by shared tables. A cluster is cut into blocks, and each
  pair of blocks is one task's work: it counts common shingles of all nodes exactly, and returns
  only links that join two groups. So the links, unlike the pairs, grow with the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.columns import SPACED, blocks, mix, shingle_sets
from surgeline.llm.graph import components
from surgeline.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY = 80
SIDE = 9
#: Nodes and shingles of a block, about; a task holds two blocks.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 500_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 4 * SIDE, dtype=np.uint64) | np.uint64(1)


def _signature_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, offsets = shingle_sets(block, SPACED, shingle_words)
                sizes, n = np.diff(offsets), block.last - block.first
                full, halves, sums = np.flatnonzero(sizes), np.zeros((n, 2 * SIDE), np.uint64), np.zeros((2, n), np.uint64)
                if len(full):
                    starts = offsets[:-1][full]
                    sums[0, full] = np.add.reduceat(shingles, starts)
                    sums[1, full] = np.add.reduceat(mix(shingles), starts)
                    for k in range(2 * SIDE):
                        pair = (np.minimum.reduceat(shingles * _FACTORS[2 * k + i], starts) for i in (0, 1))
                        # The last bit tells the two collections apart.
                        halves[full, k] = mix(next(pair) * np.uint64(2 * k + 1) + mix(next(pair))) & ~np.uint64(1) | np.uint64(k % 2)
                held = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * SIDE * n + 1, 2 * SIDE), pa.int32()), pa.array(halves.ravel().view(np.int64)))
                columns = [batch.column("doc_id").slice(block.first, n), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), held]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum_a", "sum_b", "halves"])

    return run


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each document: set size, two sums that identify the set, and the 2 x ``SIDE`` table halves."""
    kind = "doc_id long, n_shingles long, sum_a long, sum_b long, halves array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_signature_batches(shingle_words), kind)


def _set_batches(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, offsets = shingle_sets(block, SPACED, shingle_words)
                held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
                ids = batch.column("doc_id").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids, held], ["doc_id", "shingles"])

    return run


def _tables(nodes: DataFrame) -> DataFrame:
    """(table, doc_id, n_shingles) for every table that holds two or more nodes."""
    halves = nodes.select("doc_id", "n_shingles", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    left = halves.join(shared, "half", "left_semi").groupBy("doc_id", "n_shingles").agg(F.collect_set("half").alias("halves"))

    def side(k: int) -> Column:
        return F.filter("halves", lambda h: h.bitwiseAND(F.lit(1)) == k)

    pairs = F.flatten(F.transform(side(0), lambda x: F.transform(side(1), lambda y: F.xxhash64(x, y))))
    rows = left.select(F.explode(pairs).alias("table"), "doc_id", "n_shingles")
    full = rows.groupBy("table").agg(F.count("*").alias("members")).where("members > 1")
    return written(rows.join(full, "table"), "minhash-tables")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    compared = pairs.join(a, "a").join(b, "b").select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return written(compared.where(100 * F.col("both") >= similarity * (F.col("sizes") - F.col("both"))).select("a", "b"), "near-links")


def _ordered(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _similar_sizes(x: Column, y: Column, similarity: int) -> Column:
    return 100 * F.least(x, y) >= similarity * F.greatest(x, y)


def _hub_pairs(tables: DataFrame, similarity: int) -> DataFrame:
    met = tables.groupBy("doc_id").agg(F.sum("members").alias("met"))
    rank = F.struct("met", (-F.col("doc_id")).alias("low"), "n_shingles")
    hubs = tables.join(met, "doc_id").groupBy("table").agg(F.max(rank).alias("hub"))
    pairs = tables.join(hubs, "table").where(_similar_sizes(F.col("n_shingles"), F.col("hub.n_shingles"), similarity))
    return pairs.select(*_ordered(F.col("doc_id"), -F.col("hub.low"))).where("a < b").distinct()


def _left_nodes(tables: DataFrame, groups: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Nodes that share a table but no group so far, and that could be linked by the exact bound."""
    named = tables.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    named = named.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = named.groupBy("table").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = written(named.join(mixed.select("table"), "table").select("table", "doc_id", "component", "n_shingles"), "mixed-tables")
    shingles = sets.join(mixed.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.explode("shingles").alias("shingle"))
    # A shingle is known by its only owner unless it has several.
    owners = shingles.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    alone = owners.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("alone"))
    bound = mixed.join(alone, "doc_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("alone", F.lit(0)))
    # No partner is smaller than the smallest node of the table, nor than its similarity allows.
    smallest = bound.groupBy("table").agg(F.min("n_shingles").alias("smallest"))
    union = F.col("n_shingles") + F.greatest("smallest", F.ceil(F.col("n_shingles") * similarity / 100)) - F.col("common")
    able = bound.join(smallest, "table").where(100 * F.col("common") >= similarity * F.greatest(union, F.col("n_shingles")))
    return written(able.select("table", "doc_id", "component"), "left-nodes")


def _link_groups(similarity: int):
    def run(rows: pa.Table) -> pa.Table:
        """Links that join the groups of two blocks, from exact counts of common shingles."""
        ids, group = rows["doc_id"].to_numpy(), rows["component"].to_numpy().copy()
        held = rows["shingles"].combine_chunks()
        sizes = np.diff(held.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, shingle = np.unique(held.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(shingle, kind="stable")
        owners, starts = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
        ends, links = np.cumsum(sizes), []
        for i in range(len(ids)):
            own = shingle[ends[i] - sizes[i] : ends[i]]
            count = starts[own + 1] - starts[own]
            at = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owners[at], minlength=len(ids))
            near = np.flatnonzero((100 * common >= similarity * (sizes + sizes[i] - common)) & (group != group[i]))
            for j in near.tolist():
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*links, strict=True) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _block_links(left: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links between groups among all nodes of each cluster."""
    lowest = left.groupBy("table").agg(F.min("doc_id").alias("b"))
    clusters = components(left.join(lowest, "table").select(F.col("doc_id").alias("a"), "b").distinct())
    nodes = left.select("doc_id", "component").distinct().join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id", "left")
    nodes = written(nodes.withColumn("cluster", F.coalesce("cluster", "doc_id")).join(sets, "doc_id"), "cluster-nodes")
    n_blocks = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int")
    blocked = nodes.join(nodes.groupBy("cluster").agg(n_blocks.alias("blocks")), "cluster")
    blocked = blocked.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    tasks = blocked.select("doc_id", "component", "shingles", "cluster", "blocks", "own", other.alias("other"))
    # A block meets itself within every pair, so a pair of its own is needed only if it is alone.
    tasks = tasks.where("blocks = 1 or own != other")
    pair = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    grouped = tasks.select("doc_id", "component", "shingles", "cluster", *pair).groupBy("cluster", "low", "high")
    return written(grouped.applyInArrow(_link_groups(similarity), "a long, b long"), "near-links")


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """For each document: doc_id, n_shingles, component_id (the smallest doc_id of its group) and kept.

    A text of fewer words than a shingle has them all as its one shingle. A document without
    words, or without a doc_id, is linked with nothing and kept. Rows with the same doc_id are
    one document.
    """
    signed = written(signatures(docs, shingle_words), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    nodes = usable.groupBy("sum_a", "sum_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("halves").alias("halves"))
    nodes = written(nodes, "near-nodes")
    tables = _tables(nodes)
    wanted = tables.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = written(texts.mapInArrow(_set_batches(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    links = _linked(_hub_pairs(tables, similarity), sets, similarity)
    groups = components(links)
    more = _block_links(_left_nodes(tables, groups, sets, similarity), sets, similarity)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = nodes.join(groups, nodes["doc_id"] == groups["node"], "left")
    named = named.select("sum_a", "sum_b", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    out = signed.drop("halves").join(named, ["sum_a", "sum_b", "n_shingles"], "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    gone = group_documents(docs, shingle_words, similarity).where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")
