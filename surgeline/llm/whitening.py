"""Whiten embeddings: turn them into components without correlation and with variance 1.

Covariances come from variances alone: half of what the variance of the sum of two dimensions has over their own
variances. So all that is summed over the vectors are squares, one for each dimension and one for each pair.
They are exact: values are whole numbers, each dimension is centred on its mean rounded down before it is squared,
and the remainder of the mean, which is below 1, is taken off at the end in whole numbers of any length.

What tasks give out and the driver collects grows with the square of the dimensions, not with the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.tables import written

#: Entries become whole numbers: this many steps for 1, moved up by an offset.
STEPS, OFFSET = 1024, 100_000
#: Vectors with an entry of this size or more are no embeddings, and are left out.
LARGEST = float(1 << 20)

_WHOLE = pa.decimal128(38, 0)
_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, and only numbers. NaN counts as larger than any number."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(batch.num_rows, -1) + OFFSET


def _decimals(numbers) -> pa.Array:
    return pa.array([Decimal(int(x)) for x in numbers], _WHOLE)


def _add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _whole(batch).sum(0).astype(object)
    if n:
        d = len(total)
        yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array([n] * d, pa.int64()), _decimals(total)], ["i", "n", "total"])


def _square_batches(centres: np.ndarray):
    """Sums of squares for each dimension (i, i) and each sum of two (i, j)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(centres)
        sums = [np.zeros(d - i, object) for i in range(d)]
        for batch in batches:
            if not batch.num_rows:
                continue
            off = _whole(batch) - centres
            if int(np.abs(off).max()) ** 2 * 4 * len(off) >= 1 << 63:
                off = off.astype(object)
            off = np.ascontiguousarray(off.T)
            for i in range(d):
                both = off[i:] + off[i]
                both[0] = off[i]
                sums[i] += (both * both).sum(1).astype(object)
        for i, own in enumerate(sums):
            if own.any():
                columns = [pa.array([i] * (d - i), pa.int32()), pa.array(range(i, d), pa.int32()), _decimals(own)]
                yield pa.RecordBatch.from_arrays(columns, ["i", "j", "total"])

    return run


@dataclass
class Fit:
    """Exact mean of the vectors, as ``centres`` plus ``rest`` / ``n``, and their covariance."""

    n: int
    centres: np.ndarray
    rest: list[int]
    covariance: np.ndarray


def _fit(vectors: DataFrame) -> Fit:
    rows = vectors.mapInArrow(_add_batches, "i int, n long, total decimal(38,0)").groupBy("i").agg(F.sum("n"), F.sum("total")).collect()
    rows.sort()
    n, totals = rows[0][1], [int(row[2]) for row in rows]
    centres, rest = np.array([t // n for t in totals], np.int64), [t % n for t in totals]
    squares = vectors.mapInArrow(_square_batches(centres), "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total"))
    found = {(i, j): int(total) for i, j, total in squares.collect()}
    d = len(totals)
    # Variances times n * n, in whole numbers.
    own = [n * found.get((i, i), 0) - rest[i] ** 2 for i in range(d)]
    covariance = np.diag([v / n**2 for v in own])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * found.get((i, j), 0) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return Fit(n, centres, rest, covariance)


def _project_batches(fit: Fit, weights: np.ndarray):
    """Each vector's exact deviation from the mean, times n, squared; and its whitened components."""
    rest, n = np.array(fit.rest, object), fit.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            off = _whole(batch) - fit.centres
            exact = n * off.astype(object) - rest
            whitened = (off - (rest / n).astype(np.float64)) @ weights
            components = pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), weights.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _decimals((exact * exact).sum(1)), components], ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The first ``components`` whitened components of each vector in ``vectors`` (vec_id, embedding), a row each.

    Vectors are left out if they are null or empty, have an entry that is null, not a number or not below
    ``LARGEST``, or are not as long as most are (of equally frequent lengths, the greatest counts). Repeated rows
    count and come back as often as they are there. An empty table gives an empty result.

    ``deviation`` is the sum over all dimensions of (n * x - S) ** 2, where x is the entry as a whole number and S
    its sum over all n vectors. ``explained`` is a component's share of all variance. ``identity_error`` measures
    the result: the largest difference between the covariance of the whitened components and the identity.
    A component without any variance is 0 throughout.
    """
    ids = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.select("vec_id", "embedding").where(_usable(F.col("embedding")))
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    if not lengths:
        return vectors.sparkSession.createDataFrame([], f"vec_id {ids}, {_RESULT}")
    usable = usable.where(F.size("embedding") == lengths[0]["length"])
    fit = _fit(usable.select("embedding"))
    values, axes = np.linalg.eigh(fit.covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(fit.covariance))
    varies = values > trace * np.finfo(float).eps * len(fit.centres)
    weights = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), 0)
    explained = np.where(varies, values / (trace or 1), 0).tolist()
    kind = f"vec_id {ids}, deviation decimal(38,0), whitened array<double>"
    done = written(usable.mapInArrow(_project_batches(fit, weights), kind), "whitened")
    k = len(explained)
    pairs = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j) for i in range(k) for j in range(i, k)]
    error = max(abs(x) for x in done.agg(*pairs).head())
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(x) for x in explained])[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
