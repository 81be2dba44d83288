"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

The components are the leading eigenvectors of the covariance matrix, which is never formed.
All that is asked of it is its product with a narrow block of vectors, one pass over the
data each time: every task multiplies its rows, and Spark adds up the parts.

The block holds more vectors than are wanted.  A Chebyshev polynomial of the covariance,
applied by its three-term recurrence, damps what lies in the unwanted part of the spectrum.
Then the block is made orthogonal again, and a small eigenproblem within it (Rayleigh-Ritz)
gives estimates of the components.  This repeats until the covariance maps each
component onto a multiple of itself, to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fieldcount.llm.frames import free_name, written

COMPONENTS = 32
#: Largest part of a component's image that may point elsewhere, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Passes between two looks at the components.
DEGREES = range(4, 17)
#: With more passes than this to go, the block grows instead.
MOST_PASSES = 60


@dataclass(frozen=True)
class Whitening:
    """A fitted model.  ``sums`` are exact for whole numbers, and so is the centring."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.total_variance


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Rows less their mean.  Its whole part goes first, so large values lose no digits."""
    whole = sums // n
    return (rows - whole).astype(np.float64) - (sums - whole * n) / n


def _sums(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray]:
    """The number of vectors, and the sum of each dimension."""
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            n, total = n + len(batch), total + _rows(batch[column], size).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"dim": np.arange(size, dtype=np.int32), "n": np.full(size, n), "total": total})

    parts = vectors.select(column).mapInArrow(add, f"dim int, n long, total {kind}")
    rows = parts.groupBy("dim").agg(F.sum("n"), F.sum("total")).orderBy("dim").collect()
    return (rows[0][1], np.array([r[2] for r in rows])) if rows else (0, np.zeros(size))


def _covariance(vectors: DataFrame, column: str, sums: np.ndarray, n: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies the covariance matrix with a block of columns."""
    size = len(sums)

    def times(block: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                rows = _centred(_rows(batch[column], size), sums, n)
                total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "part": total.ravel()})

        parts = vectors.select(column).mapInArrow(multiply, "at long, part double")
        added = parts.groupBy("at").agg(F.sum("part").alias("total")).toArrow().sort_by("at")
        return added["total"].to_numpy().reshape(block.shape) / n

    return times


def _damped(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, low: float, high: float,
            top: float, degree: int) -> np.ndarray:
    """The block under a Chebyshev polynomial that is small from ``low`` to ``high`` and grows
    beyond, scaled to about 1 at ``top``.  ``image`` is the covariance times the block."""
    half, centre = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - centre)
    before, now = block, (image - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - centre * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def leading_components(times: Callable[[np.ndarray], np.ndarray], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their eigenvectors, as columns, of a symmetric
    matrix without negative eigenvalues that is known by its products only."""
    random = np.random.default_rng(11)
    k = min(k, size)
    width = min(size, k + max(k // 2, 8))
    block = np.linalg.qr(random.standard_normal((size, width)))[0]
    low = None
    while True:
        image = times(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        rest = image - block * values
        error = np.linalg.norm(rest[:, :k], axis=0).max()
        if error <= TOLERANCE * values[0] or width == size:
            return values[:k], block[:, :k]
        # An eigenvalue lies this close to the last value.  Any below the interval are not
        # damped, so they show up in the block and widen it.
        high = values[-1]
        low = max(0.0, high - np.linalg.norm(rest[:, -1])) if low is None else min(low, high)
        growth = np.arccosh(max((values[k - 1] - (high + low) / 2) / max((high - low) / 2, 1e-300), 1.0))
        needed = np.log(error / (TOLERANCE * values[0])) / max(growth, 1e-300) * 1.1 + 1
        if needed > MOST_PASSES:
            width = min(size, 2 * width)
            block = np.linalg.qr(np.hstack([block, random.standard_normal((size, width - block.shape[1]))]))[0]
            continue
        degree = int(np.clip(needed, DEGREES[0], DEGREES[-1]))
        block = np.linalg.qr(_damped(times, block, image, low, high, values[0], degree))[0]


def whiten(vectors: DataFrame, *, vector_col: str, k: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The usable rows with the column ``whitened`` (an array with one value per component),
    and the model, fitted to all of them.

    Rows are usable if their vector is there, has no missing, infinite or NaN entry, and is as
    long as most.  Components without variance are left out, so there can be fewer than k;
    without usable rows the result is empty and there is no model."""
    column = F.col(f"`{vector_col}`")
    sound = vectors.filter(F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))) & (F.size(column) > 0))
    usual = sound.groupBy(F.size(column).alias("size")).count().agg(F.max(F.struct("count", "size"))).first()[0]
    name = free_name(vectors, "whitened")
    if usual is None:
        return vectors.limit(0).withColumn(name, F.array().cast("array<double>")), None
    size = usual["size"]
    usable = written(sound.filter(F.size(column) == size))
    n, sums = _sums(usable, vector_col, size)
    times = _covariance(usable, vector_col, sums, n)
    variances, components = leading_components(times, size, k)
    real = variances > max(variances[0], 0) * 1e-12
    variances, components = variances[real], components[:, real]
    scaled = components / np.sqrt(variances)
    # Two more products: the variance of whitened rows, and of single dimensions.
    error = np.abs(scaled.T @ times(scaled) - np.eye(len(variances))).max(initial=0)
    model = Whitening(n, sums, components, variances, _total_variance(usable, vector_col, sums, n), float(error))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = _centred(_rows(batch[vector_col], size), sums, n) @ scaled
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * out.shape[1]
            yield batch.append_column(name, pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel())))

    return usable.mapInArrow(project, StructType([*usable.schema, StructField(name, ArrayType(DoubleType()))])), model


def _total_variance(vectors: DataFrame, column: str, sums: np.ndarray, n: int) -> float:
    """The sum of the variances of all dimensions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(np.square(_centred(_rows(b[column], len(sums)), sums, n)).sum()) for b in batches)
        yield pa.RecordBatch.from_pydict({"total": [float(total)]})

    return vectors.select(column).mapInArrow(add, "total double").agg(F.sum("total")).first()[0] / n


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings`` in steps of 1/64 as whole numbers, whitened: one row per vector and component.

    ``deviation`` is the vector's squared distance from the mean, times the squared number of
    vectors, as an exact whole number; it is NULL where it does not fit into 64 bits."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    steps = F.transform("embedding", lambda c: F.when(F.abs(c.cast("double")) < 2.0**40, F.floor(64 * c.cast("double")) + 1_000_000))
    whitened, model = whiten(rows.select("vec_id", steps.alias("x")), vector_col="x")
    if model is None:
        return whitened.selectExpr("vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error")
    n = F.lit(model.n).cast("long")
    apart = F.zip_with("x", F.array(*[F.lit(int(s)) for s in model.sums]), lambda a, b: n * a - b)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda s, d: F.try_add(s, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    one = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "value"))
    return one.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", F.col("value").alias("whitened"),
                      F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
