"""Whitening of embeddings along the principal components of their covariance.

Embeddings are put on an integer grid first, and each different grid vector
counts once, so copies of popular texts don't bend the result. Tasks add up the
covariance; only matrices of the embeddings' dimension reach the driver.

There the components come from spectral divide and conquer. The polar factor of
the covariance minus a shift has the eigenvalue 1 for every component above the
shift and -1 for every one below, so it gives the projector on the upper
components. That splits the space in two, and each part is split again by its
own shift until single components are left; parts below the wanted components
are never split. The polar factor is found by the dynamically weighted Halley
iteration (QDWH), which needs only QR decompositions and products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.workspace import RunTables

GRID = 256
COMPONENTS = 4
_SLICE_VALUES = 1 << 20  # vector entries handled at once
_LONG = float(1 << 63)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    identity = np.eye(len(a))
    x = a / np.linalg.norm(a)
    low = 1e-16  # bounds the singular values of x from below
    for _ in range(12):
        ratio = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + ratio)
        weight_a = root + np.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root)) / 2
        weight_b = (weight_a - 1) ** 2 / 4
        weight_c = weight_a + weight_b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(weight_c) * x, identity]))[0]
        upper, lower = q[: len(a)], q[len(a) :]
        step = weight_b / weight_c * x + (weight_a - weight_b / weight_c) / np.sqrt(weight_c) * upper @ lower.T
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        low = min(low * (weight_a + weight_b * low**2) / (1 + weight_c * low**2), 1.0)
        if moved < 1e-13 * len(a):
            break
    return x


def _halves(a: np.ndarray, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of an upper and a lower invariant subspace of ``a``, neither empty."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng(size).standard_normal((size, size))
    best = None
    # The mean lies between the extreme eigenvalues; it is moved a little if it hits one.
    for nudge in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        projector = (polar_factor(a - (mean + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = np.linalg.qr(projector @ start[:, :rank], mode="complete")[0]
        basis = np.linalg.qr(np.hstack([projector @ basis[:, :rank], basis[:, rank:]]))[0]
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(upper.T @ a @ lower)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= tolerance:
            break
    return best[1], best[2]


def top_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    tolerance = 1e-14 * len(a) * np.linalg.norm(a)

    def split(basis: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        size = len(part)
        if size == 1 or np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= tolerance:
            yield basis[:, :wanted]  # any basis will do for equal eigenvalues
            return
        upper, lower = _halves(part, tolerance)
        yield from split(basis @ upper, min(wanted, upper.shape[1]))
        if wanted > upper.shape[1]:
            yield from split(basis @ lower, wanted - upper.shape[1])

    vectors = np.hstack(list(split(np.eye(len(a)), min(count, len(a)))))
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _grid_vectors(batches: Iterator[pa.RecordBatch], grid: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches without unusable vectors, and their vectors (the last column) on the grid.

    All vectors of a slice have the same length.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 1)), 0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            for at in range(0, len(rows), max(1, _SLICE_VALUES // int(length))):
                part = batch.take(pa.array(rows[at : at + max(1, _SLICE_VALUES // int(length))]))
                entries = part.column(part.num_columns - 1).flatten().cast(pa.float64())
                values = np.floor(pc.fill_null(entries, np.nan).to_numpy().reshape(-1, length) * grid)
                usable = (np.abs(values) < _LONG).all(axis=1)  # false for NaN and infinity
                yield part.filter(pa.array(usable)), values[usable].astype(np.int64)


def _stored_vectors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    """Grid vectors of one length (the only column), slice by slice."""
    for batch in batches:
        size = max(1, _SLICE_VALUES // length)
        for at in range(0, batch.num_rows, size):
            yield batch.column(0).slice(at, size).flatten().to_numpy().reshape(-1, length)


def _sums(fit: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and their sum."""

    def add(batches):
        count, total = 0, np.zeros(length, np.int64)
        for x in _stored_vectors(batches, length):
            count, total = count + len(x), total + x.sum(axis=0)
        if count:
            yield pa.RecordBatch.from_pydict(
                {"at": np.arange(length, dtype=np.int32), "total": total, "n": np.full(length, count)}
            )

    parts = fit.mapInArrow(add, "at int, total bigint, n bigint")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect()
    return (rows[0]["n"] if rows else 0), np.array([row["total"] for row in rows], np.int64)


def _covariance(fit: DataFrame, n: int, mean: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """The covariance of the vectors after centring and multiplying by ``turn``.

    Each task passes on one matrix, row by row; rows are added up by place.
    """

    def products(batches):
        total = np.zeros((turn.shape[1], turn.shape[1]))
        for x in _stored_vectors(batches, len(mean)):
            centred = (x - mean) @ turn
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": np.arange(len(total), dtype=np.int32), "products": list(total)})

    def merge(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column("at").to_pylist(), batch.column("products"), strict=True):
                total[at] = total.get(at, 0) + row.values.to_numpy()
        if total:
            yield pa.RecordBatch.from_pydict({"at": pa.array(total, pa.int32()), "products": list(total.values())})

    schema = "at int, products array<double>"
    rows = fit.mapInArrow(products, schema).repartition("at").mapInArrow(merge, schema).collect()
    return np.array([row["products"] for row in sorted(rows, key=lambda row: row["at"])]) / n


def whiten_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS, grid: int = GRID
) -> DataFrame:
    """Embeddings along their strongest components, each scaled to variance 1.

    Every entry ``c`` becomes the integer ``floor(grid * c)``. The components are
    those of all different integer vectors, each counted once; ``n`` is their
    number. Returns a row for each embedding and component: the id,
    ``component`` (from 1, strongest first), ``n``, ``deviation`` (the squared
    distance from the mean times ``n`` squared, exact; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the
    identity, measured over all different vectors).

    Left out are null and empty vectors, those with a null, infinite or NaN
    entry (or one too large for a long), and those of another length than most
    have (of equally frequent lengths the longest counts). Repeated rows each
    get rows. There are fewer components if the vectors have fewer dimensions
    or vary in fewer; no variation at all, like an empty table, gives no rows.
    """
    tables = RunTables(embeddings.sparkSession, "whitening")
    id_type = embeddings.schema[id_col].dataType.simpleString()
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    def on_grid(batches):
        for part, x in _grid_vectors(batches, grid):
            vectors = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
            yield pa.RecordBatch.from_arrays([vectors.cast(pa.list_(pa.int64()))], names=["x"])

    every = tables.save(rows.select("vector").mapInArrow(on_grid, "x array<bigint>").distinct())
    lengths = every.groupBy(F.size("x").alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    fit = every.filter(F.size("x") == length)
    n, total = _sums(fit, length) if length else (0, np.zeros(0))
    share, turn, error = np.zeros(0), np.zeros((length, 0)), 0.0
    if n > 1:
        mean = total / n
        covariance = _covariance(fit, n, mean, np.eye(length))
        values, vectors = top_components(covariance, components)
        varied = values > 1e-13 * np.trace(covariance)
        values, vectors = values[varied], vectors[:, varied]
        share, turn = values / np.trace(covariance), vectors / np.sqrt(values)
        if len(values):
            error = float(np.abs(_covariance(fit, n, mean, turn) - np.eye(len(values))).max())

    def whiten(batches):
        for part, x in _grid_vectors(batches, grid):
            if x.shape[1] != length or not len(share):
                continue
            off = n * x - total
            exact = (off.astype(np.float64) ** 2).sum(axis=1) < _LONG
            deviation = pa.array((off**2).sum(axis=1), mask=~exact)
            each = pa.array(np.repeat(np.arange(len(x)), len(share)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(each),
                    pa.array(np.tile(np.arange(1, len(share) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n)),
                    deviation.take(each),
                    pa.array(((x - total / n) @ turn).ravel()),
                    pa.array(np.tile(share, len(x))),
                    pa.array(np.full(len(each), error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(
        whiten,
        f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, "
        "identity_error double",
    ).withColumnRenamed("id", id_col)
