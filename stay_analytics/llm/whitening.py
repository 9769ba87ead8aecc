"""Whiten embeddings: project them on uncorrelated components of unit variance.

The covariance is summed in Spark tasks. Its eigenvectors come from spectral
divide and conquer: the polar factor of the covariance less a shift tells the
directions of larger variance from the others, and each side is split again
until single components are left. These are small matrices, one row for each
dimension, that every task gets to project its vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stay_analytics.session import checkpoint_root

COMPONENTS = 16
# Entries are rounded down to 1/64 and shifted, so that sums of them are exact.
STEPS, SHIFT = 64, 1_000_000
# Sums of larger entries may not fit a long.
LARGEST = 1e9
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What a whitening needs: count and sums of the vectors it was fitted on, and one row of axes a component."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR.

    ``low`` bounds the smallest singular value from below; the weights that it
    gives make seven steps enough for any matrix that isn't singular.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), _EPS
    for _ in range(12):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < 10 * n * _EPS and 1 - low < 10 * _EPS:
            break
    return x


def split_spectrum(a: np.ndarray, wanted: int) -> np.ndarray:
    """Orthonormal columns: eigenvectors of the ``wanted`` largest eigenvalues of a symmetric matrix, largest first.

    ``(polar factor + 1) / 2`` of the shifted matrix projects on the
    eigenvectors above the shift. Where the shift hits an eigenvalue it is no
    projector, and another shift is taken. Equal eigenvalues aren't split.
    """
    n = len(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 4 * _EPS * max(abs(middle), np.linalg.norm(a)):
        return np.eye(n)[:, :wanted]
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.41, -0.41, 0.6, -0.6, 0.05, -0.05):
        projector = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            break
    else:
        return np.eye(n)[:, :wanted]
    basis = np.random.default_rng(n).standard_normal((n, n))
    for _ in range(2):  # the second pass removes what rounding left of the other side
        basis[:, :above] = projector @ basis[:, :above]
        basis, _ = np.linalg.qr(basis)
    upper, lower = basis[:, :above], basis[:, above:]
    found = upper @ split_spectrum(_within(a, upper), wanted)
    if wanted > above:
        found = np.hstack([found, lower @ split_spectrum(_within(a, lower), wanted - above)])
    return found


def _within(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    part = basis.T @ a @ basis
    return (part + part.T) / 2


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), values.dtype)


def _sum_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, sums = 0, 0
    for batch in batches:
        if batch.num_rows:
            count += batch.num_rows
            sums = sums + _vectors(batch.column("x")).sum(axis=0)
    if count:
        yield pa.record_batch([pa.array(np.arange(len(sums))), pa.array(sums), pa.array(np.full(len(sums), count))], ["i", "total", "count"])


def _sum_products(count: int, sums: np.ndarray, axes: np.ndarray | None = None):
    """Sums of products of each two entries of the centred vectors, or of their projections on ``axes``."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                centred = (count * _vectors(batch.column("x").slice(at, 4096)) - sums) / count
                if axes is not None:
                    centred = centred @ axes.T
                total = total + centred.T @ centred
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    return sum_products


def _covariance(vectors: DataFrame, count: int, sums: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    parts = vectors.mapInArrow(_sum_products(count, sums, axes), "i long, j long, total double")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow()
    size = len(sums if axes is None else axes)
    i, j = (found[c].to_numpy() for c in ("i", "j"))
    out = np.zeros((size, size))
    out[i, j] = out[j, i] = found["total"].to_numpy() / count
    return out


def whole_steps(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Ids and vectors ``x`` in whole steps: ``floor(64 * entry) + 1000000``.

    Vectors that are null or empty, or hold null, non-finite or huge entries
    (beyond 1e9), are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.size(vector).between(1, 2**31 - 1) & F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector")).where(sound)
    return rows.select("vec_id", F.transform("vector", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Components of largest variance of distinct vectors ``x``; None without vectors.

    Components without variance are left out. All sums run in tasks; the driver
    gets one number for each two dimensions.
    """
    found = vectors.mapInArrow(_sum_entries, "i long, total long, count long").groupBy("i").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).orderBy("i").toArrow()
    if not found.num_rows:
        return None
    count, sums = int(found["count"][0].as_py()), found["total"].to_numpy()
    covariance = _covariance(vectors, count, sums)
    axes = split_spectrum(covariance, components).T
    variances = np.einsum("ij,jk,ik->i", axes, covariance, axes)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > len(sums) * 16 * _EPS * np.trace(covariance)]
    return Whitening(count, sums, axes[order], variances[order], float(np.trace(covariance)))


def _project(model: Whitening):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                apart = model.count * _vectors(batch.column("x")) - model.sums
                values = apart / model.count @ model.axes.T / np.sqrt(model.variances)
                deviation = (apart * apart).sum(axis=1).astype(object)
                for i in np.flatnonzero((apart.astype(float) ** 2).sum(axis=1) > 2.0**62):
                    exact = sum(d * d for d in apart[i].tolist())
                    deviation[i] = exact if exact < 2**63 else None
                offsets = np.arange(0, values.size + 1, max(1, len(model.axes)), dtype=np.int32) if values.size else np.zeros(batch.num_rows + 1, np.int32)
                yield pa.record_batch([batch.column("vec_id"), pa.array(deviation.tolist(), pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))], ["vec_id", "deviation", "whitened"])

    return project


def whiten(embeddings: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector, its whitened values (``whitened``, an array in order of falling variance).

    Fitted on the distinct vectors in steps of 1/64, so copies don't count
    twice. ``n`` is their number; ``deviation`` the squared distance from their
    mean, times ``n`` squared, in whole steps (null if a long can't hold it);
    ``explained`` the share of each component in all variance; and
    ``identity_error`` how far the whitened vectors' covariance is from the
    identity at most. Vectors that are null, empty or hold null, non-finite or
    huge entries have no row; of several lengths, the most frequent one counts
    (the longer if equal) and the others have none. Repeated rows and null ids
    are kept. Where all vectors are equal there are no components and the arrays are empty.
    """
    spark = embeddings.sparkSession
    steps = whole_steps(embeddings, id_column, vector_column)
    folder = f"{checkpoint_root(spark)}/whitening-{uuid.uuid4().hex}"
    # Stored as Parquet, where a dictionary makes the few different entries small.
    steps.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    same_length = F.size("x") == (lengths["length"] if lengths else 0)
    distinct = distinct.where(same_length)
    model = fit_whitening(distinct, components)
    if model is None:
        return steps.limit(0).selectExpr("vec_id", "0L AS deviation", "array(0D) AS whitened", "array(0D) AS explained", "0L AS n", "0D AS identity_error")
    scaled = model.axes / np.sqrt(model.variances)[:, None]
    error = float(np.abs(_covariance(distinct, model.count, model.sums, scaled) - np.eye(len(scaled))).max()) if len(scaled) else 0.0
    rows = steps.where(same_length).mapInArrow(_project(model), "vec_id long, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return rows.select("*", shares.alias("explained"), F.lit(model.count).cast("long").alias("n"), F.lit(error).alias("identity_error"))


def whiten_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per embedding and component, for the 16 components of largest variance."""
    rows = whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("nth", "value")
    return rows.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id", (F.col("nth") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error"
    )
