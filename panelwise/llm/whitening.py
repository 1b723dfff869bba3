"""Whitening of embeddings: uncorrelated components of unit variance.

The components are the leading eigenvectors of the covariance of the different
vectors.  They are found by the Jacobi-Davidson method, which never forms the
covariance: it only asks for products of the covariance with a few vectors, and
such a product is one pass over the table.  A subspace yields approximate
eigenvectors (Rayleigh-Ritz); each is improved by the solution of a correction
equation, projected to be orthogonal to what is already found, which a few steps
of MINRES solve well enough; the corrections enlarge the subspace.  Eigenvectors
whose residual has reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import stored, tables
from panelwise.llm.vectors import complete, matrix, summed

COMPONENTS = 16
# Entries are counted in steps of 1/64 from -1,000,000 steps on, so that sums are exact.
STEPS, SHIFT = 64, 1_000_000
# A residual of this share of the largest eigenvalue is what rounding leaves in sums over many rows.
PRECISION = 1e-13
MINRES_STEPS = 4
Product = Callable[[np.ndarray], np.ndarray]


def corrections(product: Product, known: np.ndarray, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int = MINRES_STEPS) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value I)(I - QQ') t = -residual, one column for each Ritz vector.

    Q holds the ``known`` eigenvectors and the column's own Ritz vector.  All
    columns go through MINRES together, so a step costs one product.
    """

    def project(x: np.ndarray) -> np.ndarray:
        x = x - known @ (known.T @ x)
        return x - ritz * (ritz * x).sum(0)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1)

    right = project(-residuals)
    beta = np.linalg.norm(right, axis=0)
    v, v_old = right / safe(beta), np.zeros_like(right)
    out, d, d_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, sin, cos_old, sin_old = np.ones(len(beta)), np.zeros(len(beta)), np.ones(len(beta)), np.zeros(len(beta))
    rest, off = beta, np.zeros(len(beta))
    for _ in range(steps):
        # Lanczos: the next direction and a new column of the tridiagonal matrix.
        w = project(product(v) - v * values)
        diagonal = (v * w).sum(0)
        w = w - diagonal * v - off * v_old
        following = np.linalg.norm(w, axis=0)
        # Earlier rotations act on the column, a new one clears the entry below the diagonal.
        far = sin_old * off
        near = cos * cos_old * off + sin * diagonal
        here = cos * diagonal - sin * cos_old * off
        size = np.hypot(here, following)
        live = size > 0
        cos_old, sin_old = cos, sin
        cos, sin = np.where(live, here / safe(size), 1), np.where(live, following / safe(size), 0)
        d, d_old = np.where(live, (v - near * d - far * d_old) / safe(size), 0), d
        out = out + cos * rest * d
        rest = -sin * rest
        v, v_old, off = w / safe(following), v, following
    return out


def _orthonormal(new: np.ndarray, *earlier: np.ndarray) -> np.ndarray:
    """What ``new`` adds to the space of the ``earlier`` vectors, as orthonormal columns."""
    old = np.hstack(earlier)
    for _ in range(2):  # twice is enough against rounding
        norms = np.linalg.norm(new, axis=0)
        new = new[:, norms > 0] / norms[norms > 0]
        new = new - old @ (old.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new


def leading_eigenpairs(product: Product, size: int, wanted: int, seed: int = 7, most: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors as columns, of a symmetric matrix without negative ones.

    ``product`` multiplies the matrix, of ``size`` rows, with the columns it is given.
    """
    wanted = min(wanted, size)
    widest = max(4 * wanted, 20)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, wanted)))[0]
    image = product(basis)
    for _ in range(most):
        inner = basis.T @ image
        theta, turn = np.linalg.eigh((inner + inner.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        left = wanted - len(values)
        residuals = image[:, :left] - basis[:, :left] * theta[:left]
        residuals -= locked @ (locked.T @ residuals)
        scale = max(theta[0], values.max(initial=0), np.finfo(float).tiny)
        open_ = np.linalg.norm(residuals, axis=0) > PRECISION * scale
        # Only a leading run is locked: a larger eigenvalue may still turn up before the others.
        done = int(np.argmax(open_)) if open_.any() else left
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, theta[:done])
        if done == left:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, theta = basis[:, done:], image[:, done:], theta[done:]
        which = np.flatnonzero(open_[done:])
        if basis.shape[1] + len(which) > widest:
            basis, image = basis[:, : left - done], image[:, : left - done]
        new = corrections(product, locked, basis[:, which], theta[which], residuals[:, done:][:, which])
        new = _orthonormal(np.hstack([new, residuals[:, done:][:, which]]), locked, basis)[:, : max(1, widest - basis.shape[1])]
        if not new.shape[1]:
            raise ArithmeticError("the residuals do not reach double precision")
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the residuals do not reach double precision")


@dataclass
class Whitening:
    """A fitted whitening: number and sums of the different vectors, components as columns, and their quality."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from the different vectors of the column ``x``, whole numbers; None if there are none.

    Components without variance are left out.
    """
    different = stored(vectors.select("x").distinct(), "different-vectors")
    first = different.first()
    if first is None:
        return None
    size = len(first.x)
    totals = summed(different, lambda b: np.append(matrix(b.column(0)).sum(0), len(b)), (size + 1,), np.int64)
    n, sums = int(totals[-1]), totals[:-1]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return matrix(batch.column(0)) - sums / n

    def product(block: np.ndarray) -> np.ndarray:
        return summed(different, lambda b: (x := centred(b)).T @ (x @ block), block.shape) / n

    trace = float(summed(different, lambda b: np.square(centred(b)).sum(keepdims=True).ravel(), (1,))[0]) / n
    values, found = leading_eigenpairs(product, size, components)
    positive = values > trace * PRECISION * 10
    values, found = values[positive], found[:, positive]
    scaled = found / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max(initial=0)) if len(values) else 0.0
    return Whitening(n, sums, values, found, values / (trace or 1.0), error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each row of ``vectors`` (``vec_id``, ``x``) and component, numbered from 1.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the number of different vectors; null where it exceeds 64 bits.
    """
    n, sums, count = model.n, model.sums, len(model.values)
    scaled = model.components / np.sqrt(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1))
            off = n * x - sums
            beyond = np.square(off.astype(float)).sum(1) > 9e18
            rows = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(rows), n)),
                    pa.array(np.square(off).sum(1)[rows], mask=beyond[rows]),
                    pa.array(((x - sums / n) @ scaled).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                    pa.array(np.full(len(rows), model.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 leading whitened components of every embedding.

    Rows whose ``embedding`` is null or empty, or holds a null or non-finite
    entry, are left out; all others have one length.  Repeated vectors count
    once in the fit and are all returned, as are rows with a repeated or null
    ``vec_id``.  There are fewer components where the vectors vary in fewer
    directions, so a table of equal vectors gives no rows.
    """
    (embeddings,) = tables(spark, root, "embeddings")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    vectors = embeddings.where(complete("embedding")).select("vec_id", steps.alias("x"))
    model = fit(vectors)
    if model is None:
        model = Whitening(1, np.zeros(1, np.int64), np.zeros(0), np.zeros((1, 0)), np.zeros(0), 0.0)
    return whitened(vectors, model)
