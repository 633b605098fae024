"""Whitening of embeddings on their leading principal directions.

The directions come from a Chebyshev-filtered subspace iteration: Spark passes
over the centred vectors multiply their covariance with a few columns, a
polynomial recurrence of such passes damps the unwanted end of the spectrum,
and QR and a Rayleigh-Ritz step turn the columns into eigenvectors. This
repeats until every residual is at rounding level. No covariance matrix is
built; the driver holds matrices of `dimension` rows and a few columns only.

Vectors are whole numbers (embeddings in fixed steps, see `fixed_point`), so
their mean is exact and centring loses nothing, however far they lie from 0.

Vectors that are null, hold a null or have another length than most are left
out. Repeated vectors count as often as they occur. Directions without any
spread are not returned, so a table of equal vectors, or an empty one, gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored

COMPONENTS = 32
#: Degree of the filter's polynomial at most, growth of the largest eigenvalue in a
#: round at most (more would drown the smaller ones in rounding), and rounds at most.
DEGREE, GROWTH, ROUNDS = 10, 1e10, 100
#: Residual of an eigenvector against the largest eigenvalue at which it counts as exact.
EXACT = 1e-14
#: Share of the largest eigenvalue below which a direction has no spread.
NO_SPREAD = 1e-12
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
#: Bytes of vectors in one stored block.
BLOCK_BYTES = 4 << 20
#: Partial matrices that the driver adds up itself; more are first added up in tasks.
DIRECT = 64


def fixed_point(entries, steps: int = 64, shift: int = 1_000_000) -> Column:
    """An array of numbers as whole steps of 1/`steps`, plus `shift`; null where an entry is null or not finite."""
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c.cast("double") * steps) + shift))


@dataclass
class Vectors:
    """Whole-number vectors, stored in blocks, with their exact mean."""

    blocks: DataFrame
    parts: int  # tasks that read the blocks
    dimension: int
    n: int
    sums: list[int]

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the rest below 1; taking off one, then the other, is exact to a rounding."""
        whole = [s // self.n for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])

    def total(self, partial: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """The sum of `partial` (centred rows -> matrix of `shape`) over all blocks: one pass."""
        whole, rest = self.centre()
        dimension = self.dimension

        def add_up(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for matrix in matrices:
                total += matrix
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

        def over_blocks(batches):
            rows = (np.frombuffer(b, np.int64).reshape(-1, dimension) for batch in batches for b in batch["block"].to_pylist())
            return add_up(partial((x - whole) - rest) for x in rows)

        def over_totals(batches):
            return add_up(np.frombuffer(b).reshape(shape) for batch in batches for b in batch["total"].to_pylist())

        totals = self.blocks.mapInArrow(over_blocks, "total binary")
        if self.parts > DIRECT:
            totals = totals.repartition(int(self.parts**0.5)).mapInArrow(over_totals, "total binary")
        return sum((np.frombuffer(r.total).reshape(shape) for r in totals.collect()), np.zeros(shape))

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix (divisor n) times `columns`, without building it."""
        return self.total(lambda x: x.T @ (x @ columns), columns.shape) / self.n

    def trace(self) -> float:
        """Sum of all eigenvalues of the covariance."""
        return self.total(lambda x: np.array([[np.vdot(x, x)]]), (1, 1)).item() / self.n


def common_length(rows: DataFrame, vector: str) -> int:
    """The commonest length of vectors without a null, of equally common ones the longest; 0 if there are none."""
    lengths = usable(rows, vector).groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).head()
    return first.length if first else 0


def usable(rows: DataFrame, vector: str, length: int | None = None) -> DataFrame:
    """Rows whose `vector` has entries, none of them null, and the given length."""
    whole = rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull()) & (F.size(vector) > 0))
    return whole if length is None else whole.where(F.size(vector) == length)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, dimension)


def gather(rows: DataFrame, vector: str, dimension: int) -> Vectors:
    """Store the vectors of `rows` in blocks for many passes, and add them up."""
    most = max(1, BLOCK_BYTES // (8 * dimension))

    def pack(batches):
        for batch in batches:
            x = _matrix(batch["vector"], dimension)
            for i in range(0, len(x), most):
                part = x[i : i + most]
                # Sums of a block fit a long; their total may not.
                yield pa.record_batch({
                    "n": pa.array([len(part)], pa.int64()),
                    "sums": pa.array([part.sum(0)], pa.list_(pa.int64())),
                    "block": pa.array([part.tobytes()], pa.binary()),
                })

    packed = rows.select(F.col(vector).cast("array<bigint>").alias("vector")).mapInArrow(pack, "n bigint, sums array<bigint>, block binary")
    blocks = stored(packed, "vectors")
    n = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    place = F.posexplode("sums").alias("place", "part")
    sums = blocks.select(place).groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    blocks = blocks.select("block")
    return Vectors(blocks, blocks.rdd.getNumPartitions(), dimension, n, [int(r.total) for r in sums.orderBy("place").collect()])


def ritz(product: Callable, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best eigenvalues (falling) and eigenvectors within the span of `columns`, and their residuals."""
    basis, _ = np.linalg.qr(columns)
    image = product(basis)
    small = basis.T @ image
    values, turn = np.linalg.eigh((small + small.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    vectors = basis @ turn
    return values, vectors, np.linalg.norm(image @ turn - vectors * values, axis=0)


def damped(product: Callable, columns: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times `columns`: small on eigenvalues from `low` to `high`, growing fast above.

    Scaled so that the eigenvalue `top` keeps its size.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    first = scale = half / (top - middle)
    before, now = columns, (product(columns) - middle * columns) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], dimension: int, count: int, degree: int = DEGREE
) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues, falling, and unit eigenvectors of a matrix without negative eigenvalues.

    `product` multiplies the matrix with columns. Half as many columns again are
    carried along, so that the filter has a gap to work with. Ends when every
    residual is at rounding level or has stopped falling there.
    """
    carried = min(dimension, count + max(8, count // 2))
    columns = np.random.default_rng(0).standard_normal((dimension, carried))
    values, vectors, residuals = ritz(product, columns)
    low, best = values[-1], np.inf
    for _ in range(ROUNDS):
        worst = residuals[:count].max(initial=0)
        top = max(values[0], 0)
        if carried == dimension or worst <= EXACT * top or (worst > best / 2 and worst <= 100 * EXACT * top):
            break
        best = min(best, worst)
        # Eigenvalues below `low` grow as well; they then show up among the carried ones and lower it.
        low = max(0.0, min(low, values[-1]))
        high = values[-1] if values[-1] > low else (values[count - 1] + values[-1]) / 2
        if high - low <= EXACT * top:  # the carried columns hold all directions with any spread
            values, vectors, residuals = ritz(product, product(vectors))
            continue
        rate = np.arccosh((2 * top - high - low) / (high - low))
        steps = int(min(degree, max(1, np.log(GROWTH) / rate)))
        values, vectors, residuals = ritz(product, damped(product, vectors, low, high, top, steps))
    else:
        raise ArithmeticError(f"eigenvectors are not exact after {ROUNDS} rounds: residual {worst:.2g} of {top:.2g}")
    return values[:count], vectors[:, :count]


@dataclass
class Whitening:
    """Directions of `n` vectors, by falling spread, that whiten them.

    `explained` is each direction's share of the whole spread. `error` is the
    largest entry by which the whitened vectors' covariance misses the identity.
    """

    vectors: Vectors
    values: np.ndarray
    directions: np.ndarray
    explained: list[float]
    error: float

    def transform(self, rows: DataFrame, key: str, vector: str) -> DataFrame:
        """`key`, `whitened` (a number per direction) and `deviation` of each usable row.

        `deviation` is the exact squared distance between n times the vector and
        the sum of all vectors.
        """
        whole, rest = self.vectors.centre()
        n, dimension = self.vectors.n, self.vectors.dimension
        remainder = np.array([s - int(w) * n for s, w in zip(self.vectors.sums, whole)], object)
        scaled = self.directions / np.sqrt(self.values)

        def project(batches):
            for batch in batches:
                x = _matrix(batch["vector"], dimension) - whole
                whitened = (x - rest) @ scaled
                fits = dimension * (n * (int(np.abs(x).max(initial=0)) + 1)) ** 2 < 1 << 63
                kind = np.int64 if fits else object
                far = n * x.astype(kind) - remainder.astype(kind)
                yield pa.record_batch({
                    "key": batch["key"],
                    "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
                    "deviation": pa.array([Decimal(int(d)) for d in (far * far).sum(1)], pa.decimal128(38, 0)),
                })

        kind = rows.schema[key].dataType.simpleString()
        found = usable(rows, vector, dimension).select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("vector"))
        projected = found.mapInArrow(project, f"key {kind}, whitened array<double>, deviation decimal(38,0)")
        return projected.withColumnRenamed("key", key)


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all usable vectors; none if they do not differ."""
    dimension = common_length(rows, vector)
    if not dimension:
        return None
    vectors = gather(usable(rows, vector, dimension), vector, dimension)
    values, directions = leading_eigenvectors(vectors.covariance_times, dimension, min(components, dimension))
    spread = values > NO_SPREAD * max(values[0], 0)
    if not spread.any():
        return None
    values, directions = values[spread], directions[:, spread]
    scaled = directions / np.sqrt(values)
    covariance = vectors.total(lambda x: (x @ scaled).T @ (x @ scaled), (len(values), len(values))) / vectors.n
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(vectors, values, directions, (values / vectors.trace()).tolist(), error)


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """One row per embedding and direction: its whitened value, the direction's share of the spread, and the fit's error."""
    rows = embeddings.select("vec_id", fixed_point("embedding").alias("steps"))
    fit = fit_whitening(rows, "steps")
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    explained = F.array(*map(F.lit, fit.explained))
    return fit.transform(rows, "vec_id", "steps").select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(fit.vectors.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fit.error).alias("identity_error"),
    )
