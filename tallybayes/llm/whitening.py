"""Whitening of vectors by their leading principal components, found by Chebyshev-filtered subspace iteration.

Entries are first rounded down to a grid of whole numbers, so that sums over the
vectors are exact. The covariance is that of the distinct vectors, however often
each occurs. It is never formed: a pass over the vectors multiplies it with a small
block of columns (centred vectors times columns, times the vectors again), task by
task, and the parts are added up.

Each round projects the covariance on the block (Rayleigh-Ritz), which gives
eigenvalues, eigenvectors and how far each is from being one. Then a Chebyshev
polynomial of the covariance, one pass per degree, damps all directions whose
eigenvalues lie below the block's smallest and raises the others; a QR
decomposition makes the columns orthogonal again. This ends once every wanted
pair is certified by its residual.

Vectors that are null or hold null or non-finite components are left out. Entries
may be up to 10^12 in size. All vectors must have equal lengths. A repeated row is
whitened as often as it occurs. Directions without any variance give no component,
so an empty table or a single distinct vector gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.llm.texts import stored

#: The grid: entries become floor(STEPS * entry) + OFFSET.
STEPS, OFFSET = 64, 1_000_000

#: Columns beyond the wanted ones. More of them make each round damp the rest faster.
SPARE_COLUMNS = 16
DEGREE = 10
#: How much more, as a natural logarithm, a polynomial may raise the first direction than the last wanted one.
MOST_CONTRAST = 25.0
#: Passes spent on the lower end of the spectrum, which the polynomial has to know.
LANCZOS_STEPS = 10
MOST_ROUNDS = 60
#: All pairs are certified once their residuals are this small against the largest eigenvalue, or once those are small
#: enough and no longer fall, as rounding errors keep them up.
RESIDUAL, SMALL_RESIDUAL = 1e-13, 1e-11
#: Smaller shares of the variance are rounding errors.
NO_VARIANCE = 1e-12

RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class NotConverged(RuntimeError):
    """The leading components could not be certified."""


@dataclass(frozen=True)
class Components:
    """Unit eigenvectors (columns) of the covariance by falling eigenvalue, with the size and sums of the vectors they were fitted to."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with a usable vector, and ``x``, that vector as whole numbers."""
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(usable).withColumn("x", F.transform(v, lambda c: F.floor(c * STEPS) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n, without losing digits to the size of x."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


class CovariancePasses:
    """Products with the covariance of stored vectors, each computed in one pass over the vectors."""

    def __init__(self, points: DataFrame, n: int, sums: np.ndarray):
        self.points, self.n, self.sums = points, n, sums

    def _mean(self, part: Callable[[np.ndarray], np.ndarray], columns: int) -> np.ndarray:
        """The sum of ``part`` over all batches of centred vectors, divided by the number of vectors."""
        n, sums = self.n, self.sums

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(_centred(_matrix(b.column(0)), n, sums)) for b in batches if b.num_rows)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"row": np.arange(len(total))} | {f"c{i}": total[:, i] for i in range(columns)})

        schema = "row long, " + ", ".join(f"c{i} double" for i in range(columns))
        rows = self.points.mapInArrow(parts, schema).groupBy("row").agg(*(F.sum(f"c{i}") for i in range(columns))).collect()
        return np.array(sorted(map(tuple, rows)))[:, 1:] / n

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times the block."""
        return self._mean(lambda x: x.T @ (x @ block), block.shape[1])

    def between(self, block: np.ndarray) -> np.ndarray:
        """The covariances of the vectors' projections on the block's columns."""
        return self._mean(lambda x: (x @ block).T @ (x @ block), block.shape[1])

    def variance(self) -> float:
        """The variance of all dimensions together."""
        return float(self._mean(lambda x: np.array([[(x * x).sum()]]), 1)[0, 0])


def smallest_eigenvalue(times: Callable[[np.ndarray], np.ndarray], size: int, seed: int = 13) -> float:
    """A lower estimate of the covariance's smallest eigenvalue, by ``LANCZOS_STEPS`` passes with a single column."""
    column = np.random.default_rng(seed).normal(size=(size, 1))
    basis = column / np.linalg.norm(column)
    for step in range(min(size, LANCZOS_STEPS)):
        product = times(basis[:, -1:])
        products = product if step == 0 else np.hstack([products, product])
        rest = product - basis @ (basis.T @ product)
        rest -= basis @ (basis.T @ rest)
        length = np.linalg.norm(rest)
        if length <= NO_VARIANCE * np.linalg.norm(product) or step + 1 == min(size, LANCZOS_STEPS):
            break
        basis = np.hstack([basis, rest / length])
    projected = basis.T @ products
    values, turn = np.linalg.eigh((projected + projected.T) / 2)
    return max(0.0, float(values[0] - length * abs(turn[-1, 0])))


def chebyshev_filter(
    times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, low: float, high: float, degree: int
) -> np.ndarray:
    """A polynomial of the covariance times the block that keeps eigenvalues from ``low`` to ``high`` small and raises larger ones.

    ``product`` is the covariance times the block, which the caller knows already.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    before, now = block, (product - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - middle * now) / half - before
        scale = np.abs(now).max(0)  # per column, as the polynomial grows fast
        before, now = before / scale, now / scale
    return now


def usable_degree(values: np.ndarray, wanted: int, low: float, high: float) -> int:
    """The largest degree up to ``DEGREE`` that does not drown the last wanted direction in the first one's rounding errors."""
    growth = np.arccosh(np.maximum((2 * values[[0, wanted - 1]] - high - low) / (high - low), 1))
    return int(np.clip(MOST_CONTRAST / max(growth[0] - growth[1], 1e-9), 1, DEGREE))


def leading_pairs(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their eigenvectors of a ``size`` x ``size`` covariance given by its products."""
    columns = min(size, wanted + SPARE_COLUMNS)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, columns)))[0]
    low = smallest_eigenvalue(times, size) if columns < size else 0.0
    before = np.inf
    for _ in range(MOST_ROUNDS):
        product = times(block)
        projected = block.T @ product
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        settled = before / 2 < residual <= SMALL_RESIDUAL * values[0]
        if columns == size or settled or residual <= RESIDUAL * values[0]:
            return values[:wanted], block[:, :wanted]
        before = residual
        high = max(values[-1], low + NO_VARIANCE * values[0])
        block = np.linalg.qr(chebyshev_filter(times, block, product, low, high, usable_degree(values, wanted, low, high)))[0]
    raise NotConverged(f"a residual of {residual:.3g} after {MOST_ROUNDS} rounds, largest eigenvalue {values[0]:.6g}")


def fit(points: DataFrame, components: int = 16) -> Components:
    """The leading components of the distinct vectors in column ``x`` of ``points``."""
    distinct = stored(points.select("x").distinct())
    first = distinct.first()
    size = len(first["x"]) if first else 0
    n, *sums = distinct.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[i]) for i in range(size))).first()
    if not size:
        return Components(n, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    passes = CovariancePasses(distinct, n, np.array(sums, np.int64))
    values, axes = leading_pairs(passes.times, size, min(components, size))
    variance = passes.variance()
    kept = values > NO_VARIANCE * variance
    values, axes = values[kept], axes[:, kept]
    error = np.abs(passes.between(axes / np.sqrt(values)) - np.eye(len(values))).max() if len(values) else 0.0
    return Components(n, passes.sums, axes, values, values / variance if len(values) else values, float(error))


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """The sum of (n * x - sums)^2 per vector, exactly; null beyond 64 bits."""
    from_sums = n * x - sums
    if (from_sums.astype(float) ** 2).sum(1).max(initial=0) < 2**62:
        return pa.array((from_sums * from_sums).sum(1))
    exact = [sum(d * d for d in row) for row in from_sums.tolist()]
    return pa.array([d if d < 2**63 else None for d in exact], pa.int64())


def whiten(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row per usable vector and component, numbered from 1: the vector's whitened coordinate, and figures of the fit.

    ``deviation`` is the squared distance from the mean times n^2; ``explained``
    the component's share of the variance; ``identity_error`` how far the
    whitened covariance is from the identity at most.
    """
    points = on_grid(rows, vector).select(F.col(id), "x")
    model = fit(points, components)
    k = len(model.eigenvalues)
    to_white = model.axes / np.sqrt(model.eigenvalues)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if k else ():
            x = _matrix(batch.column(1))
            white = _centred(x, model.n, model.sums) @ to_white
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = {
                id: batch.column(0).take(each),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), model.n),
                "deviation": squared_deviation(x, model.n, model.sums).take(each),
                "whitened": white.ravel(),
                "explained": np.tile(model.explained, len(x)),
                "identity_error": np.full(len(each), model.identity_error),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return points.mapInArrow(projected, f"`{id}` {points.schema[id].dataType.simpleString()}, {RESULT}")
