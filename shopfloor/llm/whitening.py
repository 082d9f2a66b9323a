"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import added_up, written
from shopfloor.session import load_table


@dataclass(frozen=True)
class Whitening:
    """Mean and principal components of ``n`` distinct vectors.

    ``sums`` is the exact sum of the vectors, ``components`` has one unit column for
    each of the ``variances``, which fall, and ``total`` is the variance of all.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fixed_point(vector: Column | str, scale: int = 256) -> Column:
    """The entries of a vector in steps of ``1 / scale``, as integers.

    Their sums don't depend on the order in which tasks add them. A vector that is
    null or holds a null, NaN or infinite entry gives null.
    """
    entries = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """``part`` of all blocks of vectors, added up over the cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.astype(kind).tobytes()], pa.binary())], ["key", "sums"])

    rows = added_up(vectors.mapInArrow(run, "key bigint, sums binary"), "key", "sums", kind).collect()
    return np.frombuffer(rows[0]["sums"], kind)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with as many columns as the rank, so that ``L @ L.T`` is ``matrix``.

    The largest remaining diagonal entry is taken each time. Its rows, in the order
    of the pivots, are lower triangular.
    """
    left, order = np.diag(matrix).copy(), np.arange(len(matrix))
    least = left.max(initial=0) * len(matrix) * np.finfo(float).eps
    factor = np.zeros_like(matrix)
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(left[order[k:]]))
        if left[order[pivot]] <= least:
            return factor[:, :k]
        order[[k, pivot]] = order[[pivot, k]]
        row, rest = order[k], order[k + 1 :]
        factor[row, k] = np.sqrt(left[row])
        factor[rest, k] = (matrix[rest, row] - factor[rest, :k] @ factor[row, :k]) / factor[row, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after plane rotations of its columns that put all at right angles.

    Each round rotates disjoint pairs at once, and all pairs meet once a sweep.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros((1, columns.shape[1]))])
    half, places = len(columns) // 2, np.arange(len(columns))
    turned = bool(half)
    while turned:
        turned = False
        for _ in range(max(len(columns) - 1, 1)):
            a, b = places[:half], places[half:][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            act = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if act.any():
                turned = True
                slope = (yy[act] - xx[act]) / (2 * xy[act])
                tan = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope))
                cos = (1 / np.hypot(1, tan))[:, None]
                sin = cos * tan[:, None]
                columns[a[act]], columns[b[act]] = cos * x[act] - sin * y[act], sin * x[act] + cos * y[act]
            places[1:] = np.roll(places[1:], 1)
    return columns.T


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Principal components of the distinct vectors in the one column of ``vectors``.

    Vectors are arrays of integers of one length. Counts and sums cover all of them;
    a task holds one block of vectors and one matrix of their dimensions, and so does
    the driver. None if there is no vector.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _total(vectors, lambda x: x.sum(0), np.int64)
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    spread = _total(vectors, scatter, np.float64).reshape(len(sums), -1) / n
    rotated = orthogonal_columns(pivoted_cholesky(spread))
    variances = (rotated**2).sum(0)
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > 0]
    return Whitening(n, sums, rotated[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(spread)))


def _projection(model: Whitening, components: int) -> Callable[[np.ndarray], np.ndarray]:
    mean, axes = model.sums / model.n, model.components[:, :components] / np.sqrt(model.variances[:components])
    return lambda x: (x - mean) @ axes


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """Largest entry by which the covariance of the whitened ``vectors`` misses the identity."""
    project = _projection(model, components)

    def squares(x: np.ndarray) -> np.ndarray:
        whitened = project(x)
        return (whitened.T @ whitened).ravel()

    found = _total(vectors, squares, np.float64) / model.n
    return float(np.abs(found - np.eye(min(components, len(model.variances))).ravel()).max(initial=0))


def whiten(frame: DataFrame, vector: str, model: Whitening, components: int) -> DataFrame:
    """``frame`` with ``whitened``: the first ``components`` of each vector, or as many as vary.

    Repeated rows stay repeated; a column of the name ``whitened`` is replaced.
    """
    project = _projection(model, components)
    rest = [c for c in frame.columns if c != "whitened"]
    rows = frame.select(F.struct(*rest).alias("row"), F.col(vector).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = project(_matrix(batch.column("vector")))
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.ListArray.from_arrays(ends, found.ravel())], ["row", "whitened"]
                )

    schema = rows.select("row", F.array(F.lit(0.0)).alias("whitened")).schema
    return rows.mapInArrow(run, schema).select("row.*", "whitened")


def whitened_embeddings(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each usable embedding and component, numbered from 1 by falling variance.

    Vectors that are null, empty or hold a null or non-finite entry have no rows, and
    nor have those of another length than most (of the longest, if lengths tie). The
    components are fitted on each distinct vector once, so copies add no weight.
    ``explained`` is a component's share of the variance, ``identity_error`` a check
    over all fitted vectors, and ``deviation`` the squared distance from the mean
    times the square of their number ``n``, or null if no long holds it. Ids may be
    null or repeat. There are fewer components if fewer vary, and none in equal vectors.
    """
    usable = embeddings.select(F.col(vec_id).alias("vec_id"), fixed_point(vector).alias("vector")).where("size(vector) > 0")
    fitted = written(usable.select("vector").distinct(), "distinct-vectors")
    lengths = fitted.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    fitted = fitted.where(F.size("vector") == length)
    model = fit_whitening(fitted)
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema.format(usable.schema["vec_id"].dataType.simpleString()))
    error, n = identity_error(fitted, model, components), F.lit(model.n).cast("long")
    away = F.zip_with("vector", F.lit(model.sums.tolist()).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = F.lit((model.variances[:components] / model.total).tolist())
    return (
        whiten(usable.where(F.size("vector") == length).withColumn("deviation", deviation), "vector", model, components)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
            shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitened_embeddings(load_table(spark, tables_dir, "embeddings"))
