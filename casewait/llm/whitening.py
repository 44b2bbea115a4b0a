"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the vectors' covariance, found by a block
Jacobi-Davidson method without ever forming the covariance: Spark only
multiplies it with a few trial vectors at a time, as one pass over the
centred rows. In every round

1. the covariance is projected on the search space and solved there
   (Rayleigh-Ritz); pairs whose residual has reached double precision are
   locked and taken out of the search;
2. for every other wanted pair the projected correction equation is solved
   roughly by MINRES, all pairs side by side, one pass per step;
3. the corrections widen the search space.

The driver holds the search space only: vectors as long as an embedding, a few
for each wanted component. Rows are centred before anything is multiplied, by
a mean known exactly, so a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.llm.common import Staging, matrix_of, read_table, usable_vectors

#: MINRES steps for one correction.
INNER_STEPS = 6
#: Search vectors kept per wanted component before the search restarts from its best ones.
WIDTH = 6
#: A residual of this size, relative to the largest eigenvalue, is at double precision.
PRECISION = 64 * np.finfo(np.float64).eps

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """Rows (vec_id, x) with whole components x = floor(scale * c) + offset of the usable vectors."""
    return usable_vectors(vectors).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long") + offset).alias("x")
    )


def _totals(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` (an array for a matrix of rows) over all rows; tasks add up their own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(matrix_of(batch.column(0))).ravel()
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


class Centring:
    """The exact mean of whole-number vectors, as whole numbers and the rest of a unit."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.left = np.array([s % n for s in sums], np.int64)
        self.rest = self.left / n

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, rounded once."""
        return (x - self.whole) - self.rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum)² over each row's components; null if it doesn't fit 64 bits."""
        away = x - self.whole
        if self.n * (float(np.abs(away).max(initial=0)) + 1) * x.shape[1] ** 0.5 < 2**31.5:
            return ((self.n * away - self.left) ** 2).sum(axis=1).tolist()
        left = self.left.tolist()
        exact = [sum((self.n * a - r) ** 2 for a, r in zip(row, left, strict=True)) for row in away.tolist()]
        return [d if d < 2**63 else None for d in exact]


def _outside(space: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The vectors without their part in the space (orthonormal columns); done twice against rounding."""
    for _ in range(2):
        vectors = vectors - space @ (space.T @ vectors)
    return vectors


def minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions of symmetric systems, one per column, all advanced by the same ``apply``.

    The solution is the combination of the Lanczos vectors with the least residual.
    """
    size = np.linalg.norm(right, axis=0)
    basis = [right / np.where(size > 0, size, 1)]
    table = np.zeros((steps + 1, steps, right.shape[1]))
    for i in range(steps):
        image = apply(basis[i])
        start = np.linalg.norm(image, axis=0)
        for j, old in enumerate(basis):
            table[j, i] = (old * image).sum(axis=0)
            image = image - old * table[j, i]
        norm = np.linalg.norm(image, axis=0)
        norm[norm < 1e-10 * start] = 0  # the system is solved; what is left is rounding
        table[i + 1, i] = norm
        basis.append(np.where(norm > 0, image / np.where(norm > 0, norm, 1), 0))
    goal = np.zeros(steps + 1)
    solved = np.zeros_like(right)
    for c in range(right.shape[1]):
        goal[0] = size[c]
        share = np.linalg.lstsq(table[:, :, c], goal, rcond=None)[0]
        solved[:, c] = sum(s * v[:, c] for s, v in zip(share, basis, strict=False))
    return solved


def leading_pairs(
    product: Callable[[np.ndarray], np.ndarray], length: int, wanted: int, seed: int = 3
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    The matrix is known by ``product`` only, which multiplies it with the
    columns of an array. Each eigenvector's largest entry is positive.
    """
    wanted = min(wanted, length)
    values, locked = np.zeros(0), np.zeros((length, 0))
    space = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, min(length, wanted + 4))))[0]
    images = product(space)
    best = np.inf
    while True:
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        off = _outside(locked, images - space * ritz)
        sizes = np.linalg.norm(off, axis=0)
        missing = wanted - len(values)
        limit = PRECISION * max(abs(ritz[0]), *values[:1], 0)
        # A search space that is everything, or residuals that no longer shrink, leave only rounding.
        worst = sizes[:missing].max()
        complete = len(values) + space.shape[1] >= length or (worst > best / 2 and worst < 1e3 * limit)
        best = worst
        done = missing if complete else int(np.argmax(np.append(sizes[:missing] > limit, True)))
        values, locked = np.append(values, ritz[:done]), np.hstack([locked, space[:, :done]])
        space, images, ritz, off = space[:, done:], images[:, done:], ritz[done:], off[:, done:]
        missing -= done
        if done:
            best = np.inf
        if not missing:
            break
        if space.shape[1] > WIDTH * wanted:
            space, images = space[:, : 2 * wanted], images[:, : 2 * wanted]
        near = np.hstack([locked, space[:, :missing]])

        def corrected(t: np.ndarray, near: np.ndarray = near, shifts: np.ndarray = ritz[:missing]) -> np.ndarray:
            return _outside(near, product(t) - t * shifts)

        found = minres(corrected, -_outside(near, off[:, :missing]), INNER_STEPS)
        found = _outside(np.hstack([locked, space]), found / np.linalg.norm(found, axis=0).clip(1e-300))
        new, strength, _ = np.linalg.svd(found, full_matrices=False)
        new = new[:, strength > 1e-8 * max(strength[0], 1e-300)][:, : length - len(values) - space.shape[1]]
        new = np.linalg.qr(_outside(np.hstack([locked, space]), new))[0]
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    order = np.argsort(-values, kind="stable")
    values, locked = values[order], locked[:, order]
    return values, locked * np.sign(locked[np.abs(locked).argmax(axis=0), np.arange(len(values))])


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """Each row's whitened coordinates along the leading components, one row per component.

    Takes (vec_id, x) with whole components of equal length, and returns
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (rows),
    ``deviation`` (squared distance from the mean, times n²), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the whitened covariance is from the
    identity). A repeated row counts as often as it occurs. Directions without
    variance can't be whitened and are left out; so equal rows, a single row
    and an empty table give no rows.
    """
    staging = Staging(vectors.sparkSession, "whitening")
    rows = staging.write(vectors.select("vec_id", "x"), "vectors")
    nothing = vectors.sparkSession.createDataFrame([], WHITENED)
    n = rows.count()
    if not n:
        return nothing
    mean = Centring(n, _totals(rows, lambda x: x.sum(axis=0), "long").tolist())
    total = float(_totals(rows, lambda x: (mean.centred(x) ** 2).sum(axis=0), "double").sum()) / n

    def product(trial: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = mean.centred(x)
            return centred.T @ (centred @ trial)

        return _totals(rows, part, "double").reshape(trial.shape) / n

    if not total:
        return nothing
    variances, axes = leading_pairs(product, len(mean.whole), components)
    varied = variances > variances[0] * len(mean.whole) * np.finfo(np.float64).eps
    variances, scaled = variances[varied], axes[:, varied] / np.sqrt(variances[varied])

    def second(x: np.ndarray) -> np.ndarray:
        white = mean.centred(x) @ scaled
        return white.T @ white

    identity = np.eye(len(variances))
    error = float(np.abs(_totals(rows, second, "double").reshape(identity.shape) / n - identity).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(variances)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                x, each = matrix_of(some.column(1)), np.repeat(np.arange(some.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), some.num_rows)),
                        pa.array(np.full(len(each), n)),
                        pa.array(mean.deviations(x), pa.int64()).take(pa.array(each)),
                        pa.array((mean.centred(x) @ scaled).ravel()),
                        pa.array(np.tile(variances / total, some.num_rows)),
                        pa.array(np.full(len(each), error)),
                    ],
                    [field.split()[0] for field in WHITENED.split(", ")],
                )

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """All usable embeddings, whitened along their leading components.

    Components are floored to 1/64 and moved up by a million first.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    return whiten(whole_vectors(vectors, 64, 1_000_000), components)
