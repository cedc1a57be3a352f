"""Whitening of embeddings by their leading principal components.

The covariance matrix is never formed.  Jacobi-Davidson only needs its product with a few
vectors, which one pass over the embeddings gives for all of them at once: every batch is
centred before it is multiplied, and Spark adds up the parts.  What reaches the driver has
the size of those few vectors, whatever the number of embeddings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import own_name, stored, with_outputs

# Residual norm, as a share of the largest eigenvalue, at which a component is exact: the
# rounding of one product.
TOLERANCE = 2e-14
# Steps of the inner solver for each correction, and Ritz pairs tracked beyond those wanted.
INNER_STEPS = 6
GUARD = 4


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns ``against``."""
    kept = against
    for column in vectors.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            column = column / left
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, against.shape[1] :]


def minres(apply: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``apply(x) = rhs``, one for each column, by minimal residuals.

    Every column has its own short recurrence; one call of ``apply`` serves all of them.
    """

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast_shapes(a.shape, b.shape)), where=b != 0)

    beta = np.linalg.norm(rhs, axis=0)
    v_old, v = np.zeros_like(rhs), over(rhs, beta)
    w_old, w, x = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    left = beta.copy()
    for _ in range(steps):
        new = apply(v)
        alpha = (v * new).sum(axis=0)
        new = new - alpha * v - beta * v_old
        beta_new = np.linalg.norm(new, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        rho = np.hypot(diagonal, beta_new)
        w_new = over(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, rho)
        cos_old, cos, sin_old, sin = cos, over(diagonal, rho), sin, over(beta_new, rho)
        x = x + cos * left * w_new
        left = -sin * left
        v_old, v, w_old, w, beta = v, over(new, beta_new), w, w_new, beta_new
    return x


def jacobi_davidson(
    product: Callable[[np.ndarray], np.ndarray], size: int, count: int, tolerance: float = TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns.  ``product`` multiplies the matrix with a few columns.

    Each round takes the Ritz pairs of the search space, locks the leading ones whose
    residuals are down to rounding, and solves the correction equation of the others,
    projected off the locked vectors and their own.  The corrections extend the search space,
    which shrinks to its best Ritz vectors when it gets large.
    """
    count = min(count, size)
    most = min(size, 4 * count + 2 * GUARD)
    locked, values = np.zeros((size, 0)), []
    rng = np.random.default_rng(0)
    basis = orthonormal(rng.standard_normal((size, min(size, count + GUARD))), locked)
    image = product(basis)
    limit = 0.0
    while True:
        inner = basis.T @ image
        ritz_values, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        # An exact product would give a symmetric matrix; what is missing is its rounding.
        limit = max(tolerance * abs(ritz_values).max(initial=0), limit, 4 * np.linalg.norm(inner - inner.T))
        residual = image - basis * ritz_values
        residual -= locked @ (locked.T @ residual)
        # A search space that fills the whole space holds every eigenvector.
        whole = locked.shape[1] + basis.shape[1] >= size
        wanted = count - locked.shape[1]
        done = (np.linalg.norm(residual, axis=0) <= limit) | whole
        leading = wanted if done[:wanted].all() else int(np.argmin(done[:wanted]))
        if leading:
            locked = np.column_stack([locked, basis[:, :leading]])
            values += ritz_values[:leading].tolist()
            basis, image, residual = basis[:, leading:], image[:, leading:], residual[:, leading:]
            ritz_values, done, wanted = ritz_values[leading:], done[leading:], wanted - leading
        if not wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        open_ = np.flatnonzero(~done[: wanted + GUARD])
        own, theta = basis[:, open_], ritz_values[open_]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - own * (own * x).sum(axis=0)

        steps = minres(lambda x: projected(product(projected(x)) - theta * x), -projected(residual[:, open_]), INNER_STEPS)
        if basis.shape[1] + len(open_) > most - locked.shape[1]:
            keep = max(wanted + GUARD, most - locked.shape[1] - len(open_))
            basis, image = basis[:, :keep], image[:, :keep]
        known = np.column_stack([locked, basis])
        new = orthonormal(steps, known)
        if not new.shape[1]:
            new = orthonormal(rng.standard_normal((size, 1)), known)
        basis, image = np.column_stack([basis, new]), np.column_stack([image, product(new)])


def _added(vectors: DataFrame, width: int, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)``, ``size`` numbers, over all batches of the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            total += part(rows).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "value"])

    parts = vectors.mapInArrow(run, "at long, value double")
    out = np.zeros(size)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out


@dataclass(frozen=True)
class Whitening:
    """Centre (as a sum of two numbers for each dimension), unit components as columns with
    their variances, the total variance and the fit's largest deviation from white."""

    rows: int
    centre: tuple[np.ndarray, np.ndarray]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def project(self, vector: Column) -> Column:
        """The whitened coordinates of a vector, by falling variance."""
        (high, low), scaled = self.centre, self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def run(column: pd.Series) -> pd.Series:
            if not len(column):
                return pd.Series([], dtype=object)
            return pd.Series(list((np.stack(column.to_numpy()) - high - low) @ scaled), dtype=object)

        return run(vector)


def fit_whitening(vectors: DataFrame, count: int) -> Whitening:
    """Fit to the only column of ``vectors``: arrays of double of one length, none null."""
    sizes = vectors.agg(F.count(F.lit(1)), F.max(F.size(vectors.columns[0]))).first()
    n, width = int(sizes[0]), int(sizes[1] or 0)
    if not width:
        return Whitening(n, (np.zeros(0), np.zeros(0)), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    # The second mean corrects the rounding of the first, which matters far from zero.
    high = _added(vectors, width, width, lambda x: x.sum(axis=0)) / n
    low = _added(vectors, width, width, lambda x: (x - high).sum(axis=0)) / n
    total = _added(vectors, width, 1, lambda x: ((x - high - low) ** 2).sum())[0] / n

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - high - low
            return x.T @ (x @ columns)

        return _added(vectors, width, columns.size, part).reshape(columns.shape) / n

    if total > 0:
        values, components = jacobi_davidson(product, width, count)
        varied = values > 1e-12 * values[0]
        values, components = values[varied], components[:, varied]
    else:
        values, components = np.zeros(0), np.zeros((width, 0))
    k, error = len(values), 0.0
    if k:
        scaled = components / np.sqrt(values)

        def moments(x: np.ndarray) -> np.ndarray:
            z = (x - high - low) @ scaled
            return np.vstack([z.T @ z, z.sum(axis=0)])

        found = _added(vectors, width, (k + 1) * k, moments).reshape(k + 1, k) / n
        error = float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
    return Whitening(n, (high, low), components, values, float(total), error)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite entries only and the most frequent length (of several,
    the greatest)."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    sound = df.where(F.col(vector).isNotNull() & finite)
    common = sound.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size(vector) == (common[0] if common else 0))


def whiten(df: DataFrame, vector: str = "embedding", count: int = 32) -> DataFrame:
    """Add the vector's coordinates on up to ``count`` leading principal components, scaled to
    unit variance (``whitened``), each component's share of the variance (``explained``) and
    the largest entry by which the covariance of the result differs from the identity
    (``identity_error``).

    Rows whose vector is null, has a null or non-finite entry or another length than most are
    left out.  Directions without variance are no components, so equal vectors, or an empty
    table, give empty arrays.  Repeated rows count each time; input columns named like a
    result column are replaced.
    """
    as_double = own_name(df, "_vector")
    kept = stored(usable_vectors(df, vector).withColumn(as_double, F.col(vector).cast("array<double>")), "vectors")
    fit = fit_whitening(kept.select(as_double), count)
    share = [float(v / fit.total_variance) for v in fit.variances]
    outputs = {
        "whitened": fit.project(F.col(as_double)) if share else F.array().cast("array<double>"),
        "explained": F.array(*[F.lit(v) for v in share]).cast("array<double>"),
        "identity_error": F.lit(fit.identity_error),
    }
    return with_outputs(kept, outputs).drop(as_double)
