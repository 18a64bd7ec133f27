"""Mix sources to target weights: choose how often each document is used, without sorting any.

Every document gets a position from a hash. A source that may use only part of its
words takes the documents below a threshold position. The threshold comes from a
histogram of words over ranges of positions; only the range in which the budget runs
out is split again, until it holds one position. So each step sums numbers that were
already added up before the shuffle, and a source holding most rows costs no more.

Everything is DataFrame operations. A null text has size 0, a null source is a source
of its own, and repeated rows share a position, so they are used alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.llm.quality import count_words
from surgeline.llm.tables import column_or_null, written

#: Weights dealt to the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix for each 100 words in the corpus.
SHARE_PERCENT = 150
#: Most uses of a document, and so of a source's words.
MAX_USES = 2
#: Positions have this many bits, and each histogram splits a range by so many of them.
POSITION_BITS, STEP_BITS = 60, 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, share_percent=SHARE_PERCENT, max_uses=MAX_USES) -> DataFrame:
    """For each source its words, and the words it gives to the mix.

    Each source gets a share by weight but at most ``max_uses`` times its size; what it
    can't use goes to the others by weight. So all sources below their limit get the
    same amount per weight, the level. With the sources ordered by limit per weight, suppose
    that those before a source get their limit and split the rest among the others: the
    amount per weight is highest at the right place to stop, so the level is the maximum.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double"))
    limit = (F.col("source_size") * max_uses).cast("double")
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy()) * share_percent / 100
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    split = weighed.withColumn("level", left / F.sum("weight").over(after))
    level = F.max("level").over(Window.partitionBy())
    return split.select("source", "source_size", F.least(limit, level * F.col("weight")).alias("target"))


def _prefix(position: Column, bits: int) -> Column:
    return F.shiftright(position, POSITION_BITS - bits)


def thresholds(sizes: DataFrame, targets: DataFrame, max_uses=MAX_USES) -> DataFrame:
    """For each source: ``uses`` of all its documents, and ``cut``: those at lower positions are used once more."""
    uses = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_uses)).cast("long")
    start = targets.withColumn("uses", F.coalesce(uses, F.lit(0).cast("long")))
    state = written(
        start.withColumn("budget", F.greatest(F.col("target") - F.col("uses") * F.col("source_size"), F.lit(0.0)))
        .withColumn("range", F.lit(0).cast("long"))
        .withColumn("open", F.lit(True)),
        "mix-thresholds",
    )
    for bits in range(STEP_BITS, POSITION_BITS + 1, STEP_BITS):
        inside = (
            sizes.alias("s")
            .join(state.where("open").alias("t"), F.expr("s.source <=> t.source"))
            .where(_prefix(F.col("position"), bits - STEP_BITS) == F.col("range"))
            .groupBy(F.col("t.source").alias("source"), _prefix(F.col("position"), bits).alias("part"))
            .agg(F.sum("size").alias("words"), F.min("position").alias("low"), F.max("position").alias("high"))
        )
        upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        inside = inside.withColumn("below", F.coalesce(F.sum("words").over(upto), F.lit(0).cast("long")))
        # The last range that starts within the budget holds the threshold.
        reached = (
            inside.alias("i")
            .join(state.alias("t"), F.expr("i.source <=> t.source"))
            .where("i.below <= t.budget")
            .groupBy(F.col("t.source").alias("source"))
            .agg(F.max_by(F.struct("i.part", "i.words", "i.below", "i.low", "i.high"), F.col("i.part")).alias("b"))
        )
        state = written(
            state.alias("t")
            .join(reached.alias("r"), F.expr("t.source <=> r.source"), "left")
            .select(
                *(f"t.{c}" for c in ("source", "source_size", "target", "uses")),
                F.expr("if(r.b is null, t.budget, t.budget - r.b.below)").alias("budget"),
                F.expr(
                    # A range with a single position is taken whole if that comes nearer to the budget.
                    f"case when r.b is null then t.range when r.b.low < r.b.high then r.b.part"
                    f" when 2 * (t.budget - r.b.below) > r.b.words then r.b.low + 1 else r.b.low end"
                ).alias("range"),
                F.expr("r.b is not null and r.b.low < r.b.high").alias("open"),
            ),
            "mix-thresholds",
        )
        if state.where("open").isEmpty():
            break
    return state.withColumnRenamed("range", "cut")


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and hash position of every document, written once for all the steps."""
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)
    columns = [F.col("doc_id"), column_or_null(docs, "source", "string").alias("source"), count_words(F.col("text")).alias("size")]
    return written(docs.select(*columns, position.alias("position")), "mix-sizes")


def _used(documents: DataFrame, cuts: DataFrame) -> DataFrame:
    joined = documents.alias("s").join(cuts.alias("t"), F.expr("s.source <=> t.source"))
    return joined.withColumn("uses_here", F.col("t.uses") + (F.col("s.position") < F.col("t.cut")).cast("long"))


def mix_plan(docs: DataFrame, weights=WEIGHTS, share_percent=SHARE_PERCENT, max_uses=MAX_USES) -> DataFrame:
    """doc_id, size, source_size, target and taken (words used, repeats counted) of every document."""
    sizes = sized(docs)
    cuts = thresholds(sizes, source_targets(sizes, weights, share_percent, max_uses), max_uses)
    return _used(sizes, cuts).select(
        "s.doc_id", "s.size", "t.source_size", "t.target", (F.col("s.size") * F.col("uses_here")).alias("taken")
    )


def mix(docs: DataFrame, weights=WEIGHTS, share_percent=SHARE_PERCENT, max_uses=MAX_USES) -> DataFrame:
    """The mix itself: each document as many times as it is used, with all its columns."""
    sizes = sized(docs)
    cuts = thresholds(sizes, source_targets(sizes, weights, share_percent, max_uses), max_uses)
    position = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)
    placed = docs.select(
        F.struct("*").alias("doc"), column_or_null(docs, "source", "string").alias("source"), position.alias("position")
    )
    uses = F.explode(F.array_repeat(F.lit(0), F.col("uses_here").cast("int")))
    return _used(placed, cuts).select("s.doc", uses.alias("use")).select("doc.*")
