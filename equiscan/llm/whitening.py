"""Whitening of embeddings along the principal components of their covariance.

The vectors are read as whole numbers on a fixed grid, so their sums and products
are exact and do not depend on how the rows are dealt.  The covariance, one small
matrix, is split on the driver: the polar factor of the shifted matrix projects on
the components above and below the shift, and each side is split again until single
components are left.  They are broadcast to whiten every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.work import staged

# Grid steps in 1.0, and the whole number that stands for 0.
STEPS, ZERO = 1024, 100_000
# Partial sums of many tasks are added up by so many before they reach the driver.
ADDERS = 16
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR (QDWH)."""
    size = len(a)
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(30):
        square = least * least
        root = np.cbrt(4 * (1 - square) / square**2)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        new = (new + new.T) / 2
        done = np.linalg.norm(new - x) < 4 * size * EPS
        x, least = new, min(1.0, least * (p + q * square) / (1 + r * square))
        if done:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the components above a shift, and their number."""
    size = len(a)
    mean = np.trace(a) / size
    centred = a - mean * np.eye(size)
    width = np.linalg.norm(centred)
    random = np.random.default_rng(size).standard_normal((size, size))
    # Around the mean there are components on both sides; a shift that meets one is moved a little.
    for move in (0.0, 0.013, -0.017, 0.031, -0.041, 0.059, -0.067):
        above = (np.eye(size) + polar_factor(centred - move * width / np.sqrt(size) * np.eye(size))) / 2
        count = round(np.trace(above))
        if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-10:
            first = np.linalg.qr(above @ random[:, :count])[0]
            both = np.hstack([above @ first, random[:, count:] - above @ random[:, count:]])
            return np.linalg.qr(both)[0], count
    return None


def components_of(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    noise = 4 * EPS * np.linalg.norm(a)
    values, columns = [], []

    def split(part: np.ndarray, basis: np.ndarray) -> None:
        if len(values) >= wanted:
            return
        own = np.trace(part) / len(part)
        halves = None if np.linalg.norm(part - own * np.eye(len(part))) <= noise else _halves(part)
        if halves is None:  # one component, or several that are equal to double precision
            values.extend(np.diag(part))
            columns.extend(basis.T)
            return
        turned, count = halves
        inner = turned.T @ part @ turned
        split(inner[:count, :count], basis @ turned[:, :count])
        split(inner[count:, count:], basis @ turned[:, count:])

    split(a, np.eye(len(a)))
    order = np.argsort(-np.array(values), kind="stable")[:wanted]
    return np.array(values)[order], np.array(columns)[order].T


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for raw in batch["raw"].to_pylist():
            one = np.frombuffer(raw, "<f8")
            total = one if total is None else total + one
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["raw"])


def _sum_of(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of what ``measure`` makes of a block of grid vectors."""
    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_grid(batch, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f8").tobytes()], pa.binary())], names=["raw"])

    parts = rows.select("grid").mapInArrow(partial_sum, "raw binary").repartition(ADDERS).mapInArrow(_added, "raw binary")
    return sum(np.frombuffer(r["raw"], "<f8") for r in parts.collect())  # ADDERS rows at most


def _grid(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["grid"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _whitened(batches: Iterator[pa.RecordBatch], sums: np.ndarray, n: int, base: np.ndarray, axes: np.ndarray, scale: np.ndarray,
              explained: np.ndarray, error: float) -> Iterator[pa.RecordBatch]:
    count = axes.shape[1]
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _grid(batch, len(sums))
        apart = n * (x - base) - (sums - n * base)
        large = np.square(apart.astype(float)).sum(1) > 2.0**62
        deviation = np.where(large, 0, (np.where(large[:, None], 0, apart) ** 2).sum(1)).tolist()
        for i in np.flatnonzero(large):
            exact = sum(int(v) ** 2 for v in apart[i])
            deviation[i] = exact if exact < 2**63 else None
        values = (x - base - (sums - n * base) / n) @ axes * scale
        rows = np.repeat(np.arange(len(x)), count)
        yield pa.RecordBatch.from_arrays([
            batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(rows), n)), pa.array(deviation, pa.int64()).take(pa.array(rows)), pa.array(values.ravel()),
            pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
            names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every usable ``vectors(vec_id, embedding)`` row along the largest principal components, scaled to variance 1.

    Returns (vec_id, component, n, deviation, whitened, explained,
    identity_error), one row per vector and component.  An entry c counts as the
    whole number floor(1024 c) + 100000.  ``n`` is the number of usable vectors,
    ``deviation`` the exact sum of (n x - S)^2 over a vector's entries, S being
    the sums over all vectors (NULL beyond a long), ``explained`` the component's
    share of the variance, and ``identity_error`` how far the covariance of the
    whitened rows is from the identity at most.

    Null vectors and those with null or non-finite entries, or entries beyond
    2^40, are left out, as are those of another length than most have (the
    longer of equally frequent ones stays).  Components without variance are not
    returned, so equal vectors, a single one or none give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
    usable = F.forall("e", lambda c: F.coalesce(F.abs(c) < 2.0**40, F.lit(False)) & ~F.isnan(c)) & (F.size("e") > 0)
    grid = staged(rows.where(usable).select("vec_id", F.transform("e", lambda c: F.floor(c * STEPS) + ZERO).alias("grid")))
    empty = grid.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                                  "explained double, identity_error double")
    length = grid.groupBy(F.size("grid").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if length is None:
        return empty
    width, n = length["width"], length["n"]
    grid = grid.where(F.size("grid") == width)
    # Whole numbers near the mean as origin: all sums and products stay whole and exact.
    zero = np.full(width, ZERO)
    sums = _sum_of(grid, lambda x: (x - zero).sum(0), width).astype(np.int64) + n * ZERO
    base = sums // n
    rest = (sums - n * base) / n
    products = _sum_of(grid, lambda x: ((x - base).T.astype(float) @ (x - base).astype(float)).ravel(), width)
    covariance = products.reshape(width, width) / n - np.outer(rest, rest)
    total = np.trace(covariance)
    if total <= 0:
        return empty
    values, axes = components_of(covariance, min(components, width))
    real = values > width * EPS * total
    values, axes = values[real], axes[:, real]
    scale = 1 / np.sqrt(values)
    white = partial(_whitened, sums=sums, n=n, base=base, axes=axes, scale=scale, explained=values / total)

    def spread(x: np.ndarray) -> np.ndarray:
        y = (x - base - rest) @ axes * scale
        return (y.T @ y).ravel()

    spreads = _sum_of(grid, spread, width)
    error = float(np.abs(spreads.reshape(len(values), -1) / n - np.eye(len(values))).max())
    return grid.mapInArrow(partial(white, error=error), empty.schema)
