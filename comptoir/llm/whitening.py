"""Whitening of embeddings with exact eigenvalues.

Embeddings are rounded to integers, so that their scatter matrix is an integer
matrix and everything up to the eigenvalues is exact.

1. Each distinct vector counts once.  Tasks sum up the products of their
   vectors; Spark adds the sums.
2. The characteristic polynomial of the scatter matrix is computed modulo many
   primes, each by reduction to Hessenberg form, and put together by Chinese
   remaindering.  The primes are spread over tasks.
3. All roots of that polynomial are real.  The number of roots above a point is
   then the number of sign changes in the coefficients of the shifted
   polynomial (Descartes' rule is exact here), which isolates every root,
   repeated ones too, to far more digits than a double has.
4. Inverse iteration in high-precision decimals gives the eigenvectors as the
   null space of the matrix less the root.

Only the scatter matrix reaches Spark's driver; its size is the number of
dimensions squared, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.materialize import store

#: An entry c becomes the integer floor(SCALE * c).  Adding a constant to it would change nothing.
SCALE = 64
#: Entries of this size and more are no embeddings; their products would not fit Spark's decimals.
_LARGEST = 2.0**44
#: Binary places to which eigenvalues of the integer scatter matrix are isolated.
_PLACES = 96
_DIGITS = 100
#: Primes that one task handles.
_PRIMES_PER_TASK = 16


def _primes(count: int) -> list[int]:
    """The largest primes below 2**31: products of two residues fit in 64 bits."""
    small = [p for p in range(3, 46341, 2) if all(p % d for d in range(3, int(p**0.5) + 1, 2))]
    found, top = [], (1 << 31) - 1
    while len(found) < count:
        low = top - (1 << 17)
        odd = np.ones(((top - low) >> 1) + 1, dtype=bool)  # stands for top, top - 2, ...
        for p in small:
            first = top % p if (top % p) % 2 == 0 else top % p + p
            odd[first >> 1::p] = False
        found += (top - 2 * np.flatnonzero(odd)).tolist()
        top -= 2 * len(odd)
    return found[:count]


def characteristic_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime, constant term first."""
    a = matrix.copy()
    size = len(a)
    for k in range(size - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        if pivot != k + 1:
            a[[k + 1, pivot]] = a[[pivot, k + 1]]
            a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, prime) % prime
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % prime) % prime
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - a[k, k] * leading[k]) % prime
        chain = 1
        for m in range(k - 1, -1, -1):
            chain = chain * int(a[m + 1, m]) % prime
            if not chain:
                break
            leading[k + 1] = (leading[k + 1] - chain * int(a[m, k]) % prime * leading[m]) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), constant term first, for a symmetric matrix."""
    size = len(matrix)
    norm = max((sum(map(abs, row)) for row in matrix), default=0)
    # No coefficient exceeds (1 + norm) ** size, as no eigenvalue exceeds the norm.
    primes = _primes((2 * (1 + norm) ** size).bit_length() // 30 + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def remainders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["prime"].to_pylist()
            found = [characteristic_modulo(np.array(
                [[x % prime for x in row] for row in shared.value], dtype=np.int64).reshape(size, size),
                prime).tolist() for prime in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["prime", "coefficients"])

    rows = (spark.createDataFrame([(x,) for x in primes], "prime long")
            .repartition(-(-len(primes) // _PRIMES_PER_TASK))
            .mapInArrow(remainders, "prime long, coefficients array<long>").collect())
    shared.destroy()
    modulus, result = 1, [0] * (size + 1)
    for prime, coefficients in rows:
        inverse = pow(modulus, -1, prime)
        result = [x + modulus * ((c - x) * inverse % prime) for x, c in zip(result, coefficients)]
        modulus *= prime
    return [x - modulus if 2 * x > modulus else x for x in result]


def _roots_above(coefficients: list[int], point: int) -> int:
    """Roots greater than ``point``, repeated ones as often as they repeat.

    For polynomials whose roots are all real.
    """
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        total = 0
        for k in range(end):
            total = shifted[k] = shifted[k] + total * point
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The ``count`` largest roots times 2**96, rounded up, in falling order.

    For polynomials with a leading 1 whose roots are all real and not negative.
    """
    size = len(coefficients) - 1
    scaled = [x << _PLACES * (size - k) for k, x in enumerate(coefficients)]
    top = -scaled[-2] if size else 0  # the sum of all roots
    found: list[int] = []

    def search(low: int, high: int, above_low: int, above_high: int) -> None:
        """Roots in (low, high], of which ``above_low - above_high`` exist."""
        if above_low == above_high or above_high >= count:
            return
        if high - low == 1:
            found.extend([high] * (above_low - above_high))
            return
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        search(middle, high, above, above_high)
        search(low, middle, above_low, above)

    search(-1, top, size, 0)
    return found[:count]


def null_vectors(matrix: np.ndarray, root: Decimal, count: int) -> np.ndarray:
    """Orthonormal vectors for an eigenvalue that is repeated ``count`` times.

    ``matrix`` holds decimals.  Inverse iteration: solving with the matrix less
    the root stretches whatever lies in the null space most.
    """
    size = len(matrix)
    a = matrix.copy()
    a[np.diag_indices(size)] -= root
    tiny = max(abs(x) for x in matrix.ravel()) * Decimal(10) ** (5 - _DIGITS) or Decimal(1)
    order = np.arange(size)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda x: abs(a[k + x, k]))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        if k + 1 < size:
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    start = np.random.default_rng(7).integers(1, 1000, (size, count))
    vectors = np.array([[Decimal(int(x)) for x in row] for row in start], dtype=object)
    for _ in range(4):
        vectors = vectors[order]
        for k in range(1, size):
            vectors[k] -= a[k, :k] @ vectors[:k]
        for k in range(size - 1, -1, -1):
            if k + 1 < size:
                vectors[k] -= a[k, k + 1:] @ vectors[k + 1:]
            vectors[k] /= a[k, k]
        for k in range(count):
            for _ in range(2):
                for m in range(k):
                    vectors[:, k] -= vectors[:, m] * (vectors[:, m] @ vectors[:, k])
                vectors[:, k] /= (vectors[:, k] @ vectors[:, k]).sqrt()
    return vectors.T


@dataclass
class Whitening:
    """What whitens an integer vector x: ``(x - sums / count) @ axes.T`` has unit covariance.

    ``explained`` is each component's share of the total variance and
    ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


def components(spark: SparkSession, scatter: list[list[int]], count: int, sums: list[int],
               wanted: int) -> Whitening:
    """Axes of the largest eigenvalues of a scatter matrix, which is ``count**2`` times the covariance.

    Directions without any variance have no axis.
    """
    total = sum(scatter[k][k] for k in range(len(scatter)))
    roots = largest_roots(characteristic_polynomial(spark, scatter), wanted) if total else []
    axes, explained = [], []
    with localcontext(Context(prec=_DIGITS)):
        matrix = np.array([[Decimal(x) for x in row] for row in scatter], dtype=object)
        unit = Decimal(2) ** _PLACES
        while roots and roots[0] > 1:
            # Roots that agree in all these places share an eigenspace.
            alike = [x for x in roots if roots[0] - x < 1 << _PLACES // 4]
            root = Decimal(alike[0]) / unit
            for vector in null_vectors(matrix, root, len(alike)):
                axes.append([float(x * count / root.sqrt()) for x in vector])
                explained.append(float(root / total))
            roots = roots[len(alike):]
    return Whitening(count, np.array(sums, dtype=object),
                     np.array(axes, dtype=float).reshape(len(axes), len(sums)), np.array(explained))


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_LARGEST))
    return F.coalesce(F.forall(vector, number), F.lit(False)) & (F.size(vector) > 0)


def _integers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have the same length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit(vectors: DataFrame, wanted: int) -> Whitening | None:
    """Whitening of distinct integer vectors (column ``x``); None without any."""
    spark = vectors.sparkSession

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: np.ndarray | int = 0
        for batch in batches:
            x = np.c_[np.ones(len(batch), dtype=np.int64), _matrix(batch["x"])]
            most = int(np.abs(x).max())
            if most < 1 << 21:  # sums of 2**11 products are exact in doubles
                for k in range(0, len(x), 1 << 11):
                    part = x[k:k + (1 << 11)].astype(np.float64)
                    sums = sums + (part.T @ part).astype(np.int64).astype(object)
            else:
                x = x.astype(object)
                sums = sums + x.T @ x
        if not isinstance(sums, int):
            a, b = np.triu_indices(len(sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                 pa.array([Decimal(int(x)) for x in sums[a, b]], pa.decimal128(38, 0))],
                names=["a", "b", "total"])

    found = vectors.mapInArrow(products, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(
        F.sum("total")).collect()
    if not found:
        return None
    size = max(row[0] for row in found)
    raw = [[0] * (size + 1) for _ in range(size + 1)]
    for a, b, total in found:
        raw[a][b] = raw[b][a] = int(total)
    count, sums = raw[0][0], raw[0][1:]
    scatter = [[count * raw[a + 1][b + 1] - sums[a] * sums[b] for b in range(size)] for a in range(size)]
    result = components(spark, scatter, count, sums, wanted)
    result.identity_error = _identity_error(vectors, result)
    return result


def _whitened(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Exact ``count * x - sums`` and the whitened vectors."""
    wide = max(int(np.abs(x).max(initial=0)), 1) * model.count >= 1 << 62
    centred = model.count * (x.astype(object) if wide else x) - (
        model.sums if wide else model.sums.astype(np.int64))
    return centred, centred.astype(np.float64) / model.count @ model.axes.T


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry of the covariance of all whitened vectors less the identity."""
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: np.ndarray | int = 0
        for batch in batches:
            y = np.c_[np.ones(len(batch)), _whitened(_matrix(batch["x"]), model)[1]]
            sums = sums + y.T @ y
        if not isinstance(sums, int):
            a, b = np.triu_indices(len(sums))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(sums[a, b])], names=["a", "b", "total"])

    size = len(model.axes)
    sums = np.zeros((size + 1, size + 1))
    for a, b, total in vectors.mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(
            F.sum("total")).collect():
        sums[a, b] = sums[b, a] = total / model.count
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whiten(embeddings: DataFrame, wanted: int = 16, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Embeddings on the ``wanted`` axes of most variance, each scaled to unit variance.

    One row per embedding and component: the id, ``component`` (1, 2, ... by
    falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean times n**2, exact; null where it exceeds a long),
    ``whitened``, ``explained`` and ``identity_error``.

    Embeddings that are null, empty or hold an entry that is null, not finite or
    beyond 2**44 are left out.  Where lengths differ, only those of the most frequent length count, of
    several the longest.  Equal vectors count once in the fit and each get their
    rows.  Directions without variance are no components, so equal vectors
    alone give no rows.  Rows with a null or repeated id are whitened like any
    other, and other columns are ignored.
    """
    usable = embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")).where(
        _usable(F.col("v"))).select("id", _integers(F.col("v")).alias("x"))
    length = usable.groupBy(F.size("x").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    kept = usable.where(F.size("x") == (length.length if length else 0))
    model = fit(store(kept.select("x").distinct(), "vectors"), wanted) if length else None
    names = ("component", "n", "deviation", "whitened", "explained", "identity_error")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0 if model is None else len(model.axes)
        for batch in batches:
            if not size or not len(batch):
                continue
            centred, found = _whitened(_matrix(batch["x"]), model)
            exact = (centred.astype(object) if int(np.abs(centred).max()) ** 2 * centred.shape[1] >> 63
                     else centred)
            far = [x if x < 1 << 63 else None for x in (exact * exact).sum(axis=1).tolist()]
            rows = np.repeat(np.arange(len(batch)), size)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows), model.count, dtype=np.int64)),
                pa.array(far, pa.int64()).take(pa.array(rows)), pa.array(found.ravel()),
                pa.array(np.tile(model.explained, len(batch))),
                pa.array(np.full(len(rows), model.identity_error, dtype=np.float64))],
                names=["id", *names])

    return kept.mapInArrow(run, f"id {dict(kept.dtypes)['id']}, component int, n long, deviation long, "
                           "whitened double, explained double, identity_error double"
                           ).withColumnRenamed("id", id_column)
