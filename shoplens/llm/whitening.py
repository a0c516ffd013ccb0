"""Whitened embeddings: uncorrelated components of variance 1.

Sums and the covariance are gathered by tasks; what reaches the driver has the
size of one vector squared. There, eigenvectors are first found in single
precision and then corrected by a few matrix products in higher precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: this many steps for each unit, counted from an offset.
SCALE, OFFSET = 1024, 100_000
#: Larger entries don't fit the whole numbers that exact sums need.
LARGEST = 1 << 40
#: Vectors that one step of a task handles together.
ROWS = 4096

COMPONENT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One correction of eigenvectors `x` of `a` (Ogita and Aishima): vectors, values, which pairs are too close to tell apart, and the largest change."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    # Rounding makes it a little uneven, which close values would blow up until vectors are no longer orthogonal.
    s = (s + s.T) / 2
    values = np.diag(s) / (1 - np.diag(r))
    off = s - np.diag(values)
    close_to = 2 * (np.sqrt((off**2).sum()) + np.sqrt((a**2).sum()) * np.sqrt((r**2).sum()))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= close_to
    change = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gaps))
    return x + x @ change, values, close, float(np.abs(change).max())


def _clusters(values: np.ndarray, close: np.ndarray) -> list[np.ndarray]:
    """Groups of eigenvalues in which each is too close to the next."""
    order = np.argsort(values)
    apart = [not close[i, j] for i, j in zip(order, order[1:])]
    return [g for g in np.split(order, np.flatnonzero(apart) + 1) if len(g) > 1]


def eigenvectors(matrix: np.ndarray, most_steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns, to double precision.

    Vectors of close eigenvalues can't be corrected one by one. They span the
    right space, so the matrix is solved anew within it, shifted by their mean
    so that small differences keep all their digits.
    """
    size = float(np.abs(matrix).max()) if matrix.size else 0.0
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = (matrix / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(most_steps):
        x, values, close, change = _corrected(a, x)
        clusters = _clusters(values, close)
        if change < 1e-17 * len(a):
            break
        for group in clusters:
            part = x[:, group]
            mean = values[group].mean()
            within = part.T @ (a @ part - mean * part)
            if (spread := np.abs(within).max()) > 0:
                x[:, group] = part @ np.linalg.eigh((within / spread).astype(np.float64))[1].astype(np.longdouble)
    order = np.argsort(-values)
    return (values[order] * size).astype(np.float64), x[:, order].astype(np.float64)


def _numbers(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and their entries as whole numbers."""
    lengths = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fine = lengths == size
    entries = lists.filter(pa.array(fine)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    whole = (np.isfinite(entries) & (np.abs(entries) < LARGEST)).all(1)
    fine[fine] = whole
    return fine, np.floor(SCALE * entries[whole]).astype(np.int64) + OFFSET


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of `part(numbers)`, a flat array of fixed length, over all whole vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                found = part(_numbers(batch.column(1).slice(at, ROWS), size)[1])
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    exact = "decimal(38,0)" if kind == "long" else kind
    cells = vectors.mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum(F.col("value").cast(exact)).alias("value")).orderBy("cell").collect()
    return np.array([int(r.value) if kind == "long" else r.value for r in cells], object if kind == "long" else np.float64)


def _squared(centred: np.ndarray) -> np.ndarray:
    """Products of each two components, and their sums at the end."""
    return np.concatenate([(centred.T @ centred).ravel(), centred.sum(0)])


def _covariance(sums: np.ndarray, n: int, size: int) -> np.ndarray:
    means = sums[size * size :] / n
    return sums[: size * size].reshape(size, size) / n - np.outer(means, means)


def whitened(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened components of each vector, those of most variance first: the columns of COMPONENT.

    `whitened` has mean 0 and variance 1 over all vectors, and no two
    components are correlated; `identity_error` is how far the covariance
    found in the result is from that. `explained` is a component's share of
    the whole variance. `n` counts the vectors, and `deviation` is the squared
    distance of n times a vector from the sum of all, or null where that is
    too large for a long.

    Left out are vectors that are null or hold null, infinite or huge entries
    (from LARGEST on), vectors of another length than most have, and
    components without variance; equal vectors or a single one thus give no
    rows. Repeated rows and null ids are kept as they are.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    nothing = vectors.sparkSession.createDataFrame([], COMPONENT)
    usual = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not usual:
        return nothing
    size = usual["size"]
    sums = _summed(rows, size, lambda x: np.append(x.sum(0), len(x)), "long")
    n, sums = int(sums[-1]), sums[:-1]
    if not n:
        return nothing
    # Vectors are centred on whole numbers first, so that no digits are lost; the rest of the mean is small.
    middle = np.array([int(s) // n for s in sums], np.int64)
    rest = np.array([int(s) % n for s in sums], np.float64) / n
    covariance = _covariance(_summed(rows, size, lambda x: _squared((x - middle) - rest), "double"), n, size)
    values, axes = eigenvectors(covariance)
    k = min(components, int((values > values[0] * size * 1e-15).sum())) if values[0] > 0 else 0
    if not k:
        return nothing
    project = axes[:, :k] / np.sqrt(values[:k])
    check = _covariance(_summed(rows, size, lambda x: _squared(((x - middle) - rest) @ project), "double"), n, k)
    error = float(np.abs(check - np.eye(k)).max())
    explained = values[:k] / np.trace(covariance)
    # The part of the sums below n times the middle; all products stay exact within 64 bits.
    left = np.array([int(s) % n for s in sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                fine, x = _numbers(part.column(1), size)
                away = x - middle
                far = ((n * away.astype(np.float64) - left) ** 2).sum(1) >= 9.2e18
                distance = pa.array(((n * away - left) ** 2).sum(1), pa.int64(), mask=far)
                m, each = len(x), np.repeat(np.arange(len(x)), k)
                ids = part.column(0).filter(pa.array(fine))
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), m), pa.int32()), pa.array(np.full(m * k, n), pa.int64()), distance.take(pa.array(each)),
                    pa.array(((away - rest) @ project).ravel()), pa.array(np.tile(explained, m)), pa.array(np.full(m * k, error))], names=[c.split()[0] for c in COMPONENT.split(", ")])

    return rows.mapInArrow(run, COMPONENT)
