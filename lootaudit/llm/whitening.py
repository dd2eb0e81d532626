"""Whitening of embeddings: decorrelated leading components of equal variance.

Vectors hold whole numbers (:func:`fixed_point` makes them from real ones), so every
sum over the corpus is exact and the result does not depend on how the rows are spread
over tasks.  Each task centres its vectors and sends one sum per pair of dimensions.
What reaches the driver is a covariance matrix, whose size depends on the dimensions
alone.  There it is brought to tridiagonal form by Householder reflections, its leading
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse
iteration, where vectors of a close cluster are kept orthogonal.  The components are
then broadcast and every vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Centred vectors multiplied at once.
BLOCK_ROWS = 4_096


def fixed_point(vector: Column, steps: int = 1 << 12) -> Column:
    """A real vector in whole ``steps`` of one, rounded down; null if an entry is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the Householder vectors that lead to them."""
    a = matrix.copy()
    n, mirrors = len(a), []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        inner = a[k + 1 :, k + 1 :]
        p = inner @ v
        w = 2 * (p - v * (v @ p))
        inner -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection.

    The signs of the pivots of T - xI count the eigenvalues below x (Sturm's theorem).
    """
    n = len(diagonal)
    off = np.concatenate([[0.0], side * side])
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side)) if n > 1 else np.zeros(1)
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny ** 0.5
    below = n - 1 - np.arange(count)
    for _ in range(80):
        middle = (low + high) / 2
        pivot, negative = np.ones(count), np.zeros(count, np.int64)
        for d, o in zip(diagonal, off, strict=True):
            pivot = d - middle - o / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            negative += pivot < 0
        up = negative <= below
        low, high = np.where(up, middle, low), np.where(up, high, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift I) x = right by elimination with row exchanges; pivots below ``least`` are lifted to it."""
    n = len(diagonal)
    d, u, v, x = diagonal - shift, np.append(side, 0.0), np.zeros(n), right.copy()
    for i in range(n - 1):
        under = side[i]
        if abs(d[i]) >= abs(under):
            d[i] = d[i] if abs(d[i]) > least else least
            f = under / d[i]
            d[i + 1] -= f * u[i]
        else:
            f = d[i] / under
            d[i], d[i + 1], u[i], v[i], u[i + 1] = under, u[i] - f * d[i + 1], d[i + 1], u[i + 1], -f * u[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i]
        x[i + 1] -= f * x[i]
    for i in reversed(range(n)):
        rest = u[i] * x[i + 1] if i + 1 < n else 0.0
        rest += v[i] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - rest) / (d[i] if abs(d[i]) > least else least)
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    n = len(matrix)
    count = min(count, n)
    if not count or not matrix.any():
        return np.zeros(count), np.eye(n)[:count]
    size = np.abs(matrix).sum(1).max()
    diagonal, side, mirrors = tridiagonal(matrix / size)
    values = eigenvalues(diagonal, side, count)
    least, rng = np.finfo(float).eps, np.random.default_rng(7)
    found = np.zeros((count, n))
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3:
            first = i
        x = rng.standard_normal(n)
        for _ in range(4):
            x = _solve(diagonal, side, value, x / np.linalg.norm(x), least)
            x /= np.linalg.norm(x)
            # Twice, because what is left after one pass may still lean on the cluster.
            for _ in range(2):
                x -= found[first:i].T @ (found[first:i] @ x)
                x /= np.linalg.norm(x)
        found[i] = x
    for k, v in reversed(list(enumerate(mirrors))):
        found[:, k + 1 :] -= 2 * np.outer(found[:, k + 1 :] @ v, v)
    return values * size, found


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors of one length; ``components`` has one row per component."""

    rows: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows of whole-number vectors."""
        near = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([(s % self.rows) / self.rows for s in self.sums])
        return ((vectors - near) - rest) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The squared length of rows * x - sums, exactly; None beyond 64 bits."""
        apart = vectors * np.int64(self.rows) - np.array(self.sums, np.int64)
        if (apart.astype(np.float64) ** 2).sum(1).max(initial=0) < 2.0**62:
            return (apart * apart).sum(1).tolist()
        exact = (apart.astype(object) ** 2).sum(1).tolist()
        return [d if d < 1 << 63 else None for d in exact]


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, length)


def _by_length(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Small pieces of batches whose vectors all have one length."""
    for batch in batches:
        lengths = np.asarray(batch.column("_whiten_length"))
        for length in np.unique(lengths).tolist():
            own = batch.filter(pa.array(lengths == length))
            for start in range(0, own.num_rows, BLOCK_ROWS):
                part = own.slice(start, BLOCK_ROWS)
                yield length, _matrix(part.column(name), length), part


def _sums(rows: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """For each vector length, the number of vectors and the sum of each dimension."""

    def add(batches):
        totals: dict[int, list] = {}
        for length, vectors, _ in _by_length(batches, "_whiten_vector"):
            n, sums = totals.get(length, (0, 0))
            totals[length] = [n + len(vectors), sums + vectors.sum(0)]
        for length, (n, sums) in totals.items():
            yield pa.record_batch({"length": pa.array([length] * length, pa.int32()), "i": pa.array(range(length), pa.int32()), "n": pa.array([n] * length, pa.int64()), "s": pa.array(sums)})

    parts = rows.select("_whiten_length", "_whiten_vector").mapInArrow(add, "length int, i int, n bigint, s bigint")
    total = parts.groupBy("length", "i").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    out: dict[int, tuple[int, list[int]]] = {}
    for r in total.orderBy("length", "i").collect():
        out.setdefault(r["length"], (r["n"], []))[1].append(int(r["s"]))
    return out


def _covariances(rows: DataFrame, sums: dict[int, tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """The covariance of each vector length, with the number of vectors as divisor.

    Vectors are centred at the whole number next to the mean before they are multiplied;
    what that leaves of the mean is below one and is taken off exactly in the end.
    """
    centres = {length: np.array([s // n for s in total], np.int64) for length, (n, total) in sums.items()}

    def multiply(batches):
        totals: dict[int, np.ndarray] = {}

        def rows_of(length: int, total: np.ndarray) -> pa.RecordBatch:
            i, j = np.triu_indices(length)
            return pa.record_batch({"length": pa.array(np.full(len(i), length, np.int32)), "i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)), "s": pa.array(total[i, j])})

        for length, vectors, _ in _by_length(batches, "_whiten_vector"):
            apart = vectors - centres[length]
            if np.abs(apart).max(initial=0) < 1 << 20:
                # Sums of products below 2**53 are exact in floating point too, and faster.
                real = apart.astype(np.float64)
                product = (real.T @ real).astype(np.int64)
            else:
                product = apart.T @ apart
            total = totals.get(length)
            if total is not None and max(total.max(), product.max()) >= 1 << 61:
                yield rows_of(length, total)
                total = None
            totals[length] = product if total is None else total + product
        for length, total in totals.items():
            yield rows_of(length, total)

    parts = rows.select("_whiten_length", "_whiten_vector").mapInArrow(multiply, "length int, i int, j int, s bigint")
    total = parts.groupBy("length", "i", "j").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    out = {length: np.zeros((length, length)) for length in sums}
    left = {length: [s - n * int(c) for s, c in zip(total_, centres[length], strict=True)] for length, (n, total_) in sums.items()}
    for r in total.toLocalIterator():
        length, i, j = r["length"], r["i"], r["j"]
        n = sums[length][0]
        out[length][i, j] = out[length][j, i] = (n * int(r["s"]) - left[length][i] * left[length][j]) / n**2
    return out


def _prepared(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has entries and no null among them."""
    vector = F.col(column).cast("array<bigint>")
    rows = vectors.select("*", vector.alias("_whiten_vector"), F.size(vector).alias("_whiten_length"))
    return rows.where((F.col("_whiten_length") > 0) & F.forall("_whiten_vector", lambda x: x.isNotNull()))


def learn_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> dict[int, Whitening]:
    """For each vector length, how to whiten vectors of that length.

    Fitted on every row that :func:`whiten` returns.  Components whose variance is
    nothing but rounding are left out, so there may be fewer than asked for: none at
    all for a single vector, or for equal ones.
    """
    rows = _prepared(vectors, column)
    sums = _sums(rows)
    learnt = {}
    for length, covariance in _covariances(rows, sums).items():
        values, found = leading_components(covariance, components)
        trace = covariance.trace()
        real = values > trace * length * np.finfo(float).eps
        learnt[length] = Whitening(*sums[length], found[real], values[real], values[real] / (trace or 1.0))
    return learnt


def whiten(vectors: DataFrame, learnt: dict[int, Whitening], column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened`` (array<double>), ``deviation`` and ``fitted_rows``.

    ``deviation`` is the exact squared length of n * x - S, where S is the sum of the n =
    ``fitted_rows`` vectors of that length; null beyond 64 bits.  Rows with a null or
    empty vector, a null entry or a length that was not learnt are left out; repeated
    rows are whitened alike.  Columns of those names are replaced.
    """
    names = [c for c in vectors.columns if c not in ("whitened", "deviation", "fitted_rows")]
    models = vectors.sparkSession.sparkContext.broadcast(learnt)

    def project(batches):
        for length, values, part in _by_length(batches, "_whiten_vector"):
            model = models.value.get(length)
            if model is None:
                continue
            out = model.apply(values)
            ends = pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32())
            added = {
                "whitened": pa.ListArray.from_arrays(ends, pa.array(out.ravel())),
                "deviation": pa.array(model.deviations(values), pa.int64()),
                "fitted_rows": pa.array([model.rows] * len(out), pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([*map(part.column, range(len(names))), *added.values()], [*names, *added])

    none = F.lit(None)
    schema = vectors.select(*names, none.cast("array<double>").alias("whitened"), none.cast("bigint").alias("deviation"), none.cast("bigint").alias("fitted_rows")).schema
    return _prepared(vectors.select(*names), column).select(*names, "_whiten_vector", "_whiten_length").mapInArrow(project, schema)


def identity_errors(whitened: DataFrame) -> DataFrame:
    """How far whitened vectors are from what they should be: ``components`` and ``identity_error``.

    For each number of components, the largest entry of their covariance minus the identity.
    """

    def multiply(batches):
        totals: dict[int, list] = {}
        for length, vectors, _ in _by_length(batches, "whitened"):
            n, sums, products = totals.get(length, (0, 0, 0))
            totals[length] = [n + len(vectors), sums + vectors.sum(0), products + vectors.T @ vectors]
        for length, (n, sums, products) in totals.items():
            i, j = np.triu_indices(length)
            first = np.where(i == j, sums[i], 0.0)
            yield pa.record_batch({"length": pa.array(np.full(len(i), length, np.int32)), "i": pa.array(i.astype(np.int32)), "j": pa.array(j.astype(np.int32)), "n": pa.array([n] * len(i), pa.int64()), "sum": pa.array(first), "product": pa.array(products[i, j])})

    rows = whitened.select("whitened", F.size("whitened").alias("_whiten_length")).where("_whiten_length > 0")
    parts = rows.mapInArrow(multiply, "length int, i int, j int, n bigint, sum double, product double")
    total = parts.groupBy("length", "i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "product")])
    means = total.where("i = j").select("length", "i", (F.col("sum") / F.col("n")).alias("mean"))
    both = total.join(means.withColumnRenamed("mean", "_a"), ["length", "i"]).join(means.select("length", F.col("i").alias("j"), F.col("mean").alias("_b")), ["length", "j"])
    error = F.abs(F.col("product") / F.col("n") - F.col("_a") * F.col("_b") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return both.groupBy(F.col("length").alias("components")).agg(F.max(error).alias("identity_error"))


def component_rows(vectors: DataFrame, column: str = "vector", components: int = 32) -> DataFrame:
    """One row for each whitened vector and component, with how good the whitening is.

    Adds to the columns of ``vectors``: ``component`` (from 1, by falling variance),
    ``fitted_rows``, ``deviation`` (see :func:`whiten`), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (see :func:`identity_errors`).
    """
    learnt = learn_whitening(vectors, column, components)
    rows = whiten(vectors, learnt, column)
    names = [c for c in rows.columns if c not in ("whitened", "component", "explained", "identity_error")]
    # One short list for each vector length.
    lists = {size: F.array(*[F.lit(float(e)) for e in model.explained]) for size, model in learnt.items() if len(model.explained)}
    errors = {r["components"]: r["identity_error"] for r in identity_errors(rows).collect()}
    explained, error = F.lit(None).cast("array<double>"), F.lit(None).cast("double")
    for size, shares in lists.items():
        explained = F.when(F.size(column) == size, shares).otherwise(explained)
    for size, value in errors.items():
        error = F.when(F.size("whitened") == size, F.lit(value)).otherwise(error)
    every = rows.select(*names, explained.alias("_shares"), error.alias("identity_error"), F.posexplode("whitened").alias("_at", "whitened"))
    return every.select(*names, (F.col("_at") + 1).alias("component"), "whitened", F.col("_shares")[F.col("_at")].alias("explained"), "identity_error")
