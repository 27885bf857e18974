"""Whitening of embeddings with components from an exact characteristic polynomial.

Entries become whole numbers, so the scatter matrix is an exact integer matrix.
Its characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, and put together by Chinese remaindering.  All roots are real:
counting sign changes of the shifted polynomial isolates each one as narrowly
as asked.  Inverse iteration in long fixed-point numbers then finds the null
space of the scatter matrix less a root, which holds the components.

Spark tasks sum the scatter, treat the primes and find the components.  The
driver holds matrices of the dimension squared and never a row of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .common import table

LIMB = 20  # bits of a part of an entry: sums of products of 2^12 such parts are exact in floating point
LIMBS = 4
WORD = 32  # bits of a part of a sum
FINE = 160  # bits after the point of a root, and of the numbers in inverse iteration


def whole_numbers(batch: pa.Array, dimension: int, scale: int) -> np.ndarray:
    """floor(scale * entry) of the vectors as a matrix of whole numbers; entries beyond 2^62 are cut there."""
    entries = batch.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)
    return np.clip(np.floor(scale * entries), -2.0**62, 2.0**62).astype(np.int64)


def usable(vector: str) -> F.Column:
    """True for vectors with entries, all of them finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scatter_sums(dimension: int, scale: int):
    """A function from batches to exact sums: of ``x[i]`` (``j`` is -1) and of ``x[i] * x[j]``, in parts of 32 bits."""
    upper = np.triu_indices(dimension)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products, seen = np.zeros(dimension, object), np.zeros((dimension, dimension), object), False
        for batch in batches:
            values = whole_numbers(batch.column(0), dimension, scale)
            for first in range(0, len(values), 1 << 12):
                part, limbs, seen = values[first:first + (1 << 12)], [], True
                while len(limbs) < LIMBS and (part.any() or not limbs):
                    low = part - (part + (1 << (LIMB - 1)) >> LIMB << LIMB)  # from -2^19 to 2^19 - 1
                    limbs.append(low.astype(float))
                    part = (part - low) >> LIMB
                for i, a in enumerate(limbs):
                    sums += a.sum(0).astype(np.int64).astype(object) << LIMB * i
                    for j, b in enumerate(limbs):
                        products += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
        if seen:
            cells = [(i, -1, v) for i, v in enumerate(sums)] + [(int(i), int(j), products[i, j]) for i, j in zip(*upper)]
            yield pa.RecordBatch.from_pydict({
                "i": pa.array([i for i, _, _ in cells], pa.int32()), "j": pa.array([j for _, j, _ in cells], pa.int32()),
                **{f"part{k}": pa.array([(v >> WORD * k) & (1 << WORD) - 1 if k < 4 else v >> WORD * k for *_, v in cells],
                                        pa.int64()) for k in range(5)}})
    return run


def scatter(vectors: DataFrame, dimension: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The exact sums of the entries and of their products over all rows of the column ``vector``."""
    parts = [f"part{k}" for k in range(5)]
    ship_package()
    found = (vectors.select("vector").mapInArrow(scatter_sums(dimension, scale), "i int, j int, " + ", ".join(
        f"{p} bigint" for p in parts)).groupBy("i", "j").agg(*[F.sum(p).alias(p) for p in parts]).toArrow().to_pylist())
    sums, products = np.zeros(dimension, object), np.zeros((dimension, dimension), object)
    for cell in found:
        value = sum(cell[p] << WORD * k for k, p in enumerate(parts))
        if cell["j"] < 0:
            sums[cell["i"]] = value
        else:
            products[cell["i"], cell["j"]] = products[cell["j"], cell["i"]] = value
    return sums, products


def primes_below(top: int, count: int) -> list[int]:
    """The largest ``count`` primes below ``top``, which is under 2^32."""
    small = [p for p in range(2, math.isqrt(top) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found: list[int] = []
    high = top
    while len(found) < count:
        low, sieve = high - (1 << 16), np.ones(1 << 16, bool)
        for p in small:
            sieve[-low % p::p] = False
        found += (low + np.flatnonzero(sieve)[::-1]).tolist()
        high = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime ``p`` < 2^31, the constant first, by way of Hessenberg form."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for column in range(n - 2):
        rows = np.flatnonzero(h[column + 1:, column])
        if not len(rows):
            continue
        pivot, next_row = column + 1 + int(rows[0]), column + 1
        h[[next_row, pivot]] = h[[pivot, next_row]]
        h[:, [next_row, pivot]] = h[:, [pivot, next_row]]
        factors = h[next_row + 1:, column] * pow(int(h[next_row, column]), -1, p) % p
        h[next_row + 1:] = (h[next_row + 1:] - factors[:, None] * h[next_row] % p) % p
        h[:, next_row] = (h[:, next_row] + (h[:, next_row + 1:] * factors % p).sum(1)) % p
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, n + 1):
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - h[k - 1, k - 1] * found[k - 1] % p) % p
        product = 1
        for i in range(k - 1, 0, -1):
            product = product * int(h[i, i - 1]) % p
            found[k] = (found[k] - product * int(h[i - 1, k - 1]) % p * found[i - 1] % p) % p
    return found[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of det(x - matrix), the constant first, of a positive semidefinite matrix of whole numbers."""
    n, trace = len(matrix), int(np.trace(matrix))
    # No elementary symmetric function of the roots exceeds its value where all roots are equal.
    bound = max(math.comb(n, k) * (-(-trace // n)) ** k for k in range(n + 1))
    primes = primes_below(1 << 31, (2 * bound + 1).bit_length() // 30 + 1)
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"p": chosen, "c": [polynomial_modulo(matrix, p) for p in chosen]})

    tasks = min(len(primes), max(1, spark.sparkContext.defaultParallelism))
    rows = (spark.createDataFrame([(p,) for p in primes], "p bigint").repartition(tasks)
            .mapInArrow(run, "p bigint, c array<bigint>").toArrow().to_pylist())
    product = math.prod(primes)
    weights = {p: product // p * pow(product // p, -1, p) for p in primes}
    found = [sum(r["c"][k] * weights[r["p"]] for r in rows) % product for k in range(n + 1)]
    return [c - product if 2 * c > product else c for c in found]


def roots_above(polynomial: list[int], at: int, bits: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``at / 2^bits``, each as often as it occurs."""
    n = len(polynomial) - 1
    # Coefficients of 2^(bits n) p((x + at) / 2^bits), whose positive roots are as many as its changes of sign.
    shifted = [c << bits * (n - k) for k, c in enumerate(polynomial)]
    for i in range(n):
        for k in range(n - 1, i - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots in units of ``2^-bits`` (rounded down), falling, each with how often it occurs.

    Roots that agree to the last bit count as one.
    """
    top = 1 << max(c.bit_length() for c in polynomial[-2:]) + bits  # minus the second coefficient is the roots' sum
    found, pending = [], [(0, top, roots_above(polynomial, 0, bits), 0)]
    while pending and sum(times for _, times in found) < count:
        low, high, above_low, above_high = pending.pop()
        if above_low == above_high:
            continue
        if high - low == 1:
            found.append((low, above_low - above_high))
            continue
        if above_low - above_high == 1 and (root := refined(polynomial, low, high, bits)) is not None:
            found.append((root, 1))
            continue
        middle = (low + high) // 2
        above = roots_above(polynomial, middle, bits)
        pending += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def refined(polynomial: list[int], low: int, high: int, bits: int) -> int | None:
    """The one simple root in ``(low, high]`` to the last bit, by halving; None if the signs at the ends don't differ."""
    n = len(polynomial) - 1
    scaled = [c << bits * (n - k) for k, c in enumerate(polynomial)]

    def value(at: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * at + c
        return total

    below, above = value(low), value(high)
    if not below or not above or (below > 0) == (above > 0):
        return None
    while high - low > 1:
        middle = (low + high) // 2
        found = value(middle)
        if found and (found > 0) == (below > 0):
            low = middle
        else:
            high = middle
    return low


def null_space(matrix: np.ndarray, root: int, times: int, bits: int) -> list[list[float]]:
    """``times`` orthogonal unit vectors that ``matrix`` less ``root / 2^bits`` takes to zero, by inverse iteration.

    Numbers are whole numbers of units of ``2^-bits`` of the matrix's largest entry.
    """
    n, size = len(matrix), max(1, max(abs(int(v)) for v in matrix.flat)).bit_length()
    a = np.array([[(int(v) << 2 * bits) >> size for v in row] for row in matrix], object) >> bits
    a[np.diag_indices(n)] -= root >> size
    one = 1 << bits
    order, lower = list(range(n)), np.zeros((n, n), object)
    for k in range(n):
        pivot = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
        for rows in (a, lower):
            rows[[k, pivot]] = rows[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        a[k, k] = a[k, k] or 1  # a matrix less its root is singular
        lower[k + 1:, k] = np.array([(int(v) << bits) // int(a[k, k]) for v in a[k + 1:, k]], object)
        a[k + 1:, k:] -= np.outer(lower[k + 1:, k], a[k, k:]) >> bits
    draw, found = np.random.default_rng(0), []
    for _ in range(times):
        x = np.array([int(v) << bits - 20 for v in draw.integers(-(1 << 20), 1 << 20, n)], object)
        for _ in range(3):
            x = x[order]
            for k in range(n):
                x[k + 1:] -= lower[k + 1:, k] * x[k] >> bits
            for k in range(n - 1, -1, -1):
                x[k] = (int(x[k]) << bits) // int(a[k, k])
                x[:k] -= a[:k, k] * x[k] >> bits
            for _ in range(2):
                largest = max(abs(int(v)) for v in x) or 1
                x = np.array([(int(v) << bits) // largest for v in x], object)
                for y in found:
                    x = x - (y * (int((x * y).sum()) >> bits) >> bits)
            length = math.isqrt(int((x * x).sum())) or 1
            x = np.array([(int(v) << bits) // length for v in x], object)
        found.append(x)
    return [[int(v) / one for v in x] for x in found]


def components(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[np.ndarray, list[float]]:
    """Unit eigenvectors as rows, and eigenvalues, of the ``count`` largest positive eigenvalues, falling."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, FINE)
    if not roots:
        return np.zeros((0, len(matrix))), []
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.to_pylist()
            yield pa.RecordBatch.from_pydict({"at": [r["at"] for r in chosen], "vectors": [
                null_space(matrix, int(r["root"]), r["times"], FINE) for r in chosen]})

    rows = [(at, str(root), times) for at, (root, times) in enumerate(roots)]
    found = (spark.createDataFrame(rows, "at bigint, root string, times int").repartition(len(rows))
             .mapInArrow(run, "at bigint, vectors array<array<double>>").toArrow().to_pylist())
    vectors = [v for r in sorted(found, key=lambda r: r["at"]) for v in r["vectors"]]
    values = [root / (1 << FINE) for root, times in roots for _ in range(times)]
    return np.array(vectors[:count]), values[:count]


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 32,
           scale: int = 64) -> DataFrame:
    """A row for each vector and component: its whitened coordinate, and how the vector and the component stand out.

    Entries count as ``floor(scale * entry)``.  ``whitened`` is the centred
    vector along the component, over the root of the component's variance, and
    ``explained`` that variance's share of all.  ``n`` is the number of vectors,
    ``deviation`` the exact squared distance from the mean times ``n`` squared
    (null if it doesn't fit a long), and ``identity_error`` how far the
    covariance of the whitened coordinates is from the identity at most.

    Vectors that are null or empty or hold null or non-finite entries are left
    out, and so are those of another length than most have (of equally frequent
    lengths the greatest counts).  Directions without any variance have no
    component, so a table of equal vectors, like an empty one, gives no rows.
    Repeated rows repeat.  Components of equal variance are any orthogonal ones.
    """
    rows = stored(embeddings.where(usable(vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimension, n = lengths or (1, 0)
    rows = rows.where(F.size("vector") == dimension)
    sums, products = scatter(rows, dimension, scale)
    matrix = n * products - np.outer(sums, sums)  # n^2 times the covariance
    axes, values = components(embeddings.sparkSession, matrix, count) if n else (np.zeros((0, dimension)), [])
    spread = np.array([math.sqrt(v) for v in values])  # n times the standard deviation along each component
    explained = [v / int(np.trace(matrix)) for v in values]
    unit = (axes / spread[:, None]) @ matrix.astype(float) @ (axes / spread[:, None]).T
    error = float(np.abs(unit - np.eye(len(values))).max()) if values else 0.0
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not values:
                continue
            entries = whole_numbers(batch.column(1), dimension, scale)
            if dimension * (n * max(1, int(np.abs(entries).max())) + int(np.abs(sums).max())) ** 2 < 1 << 63:
                centred = n * entries - sums.astype(np.int64)
                deviation = (centred * centred).sum(1).tolist()
            else:
                centred = n * entries.astype(object) - sums
                deviation = [int(v) if v < 1 << 63 else None for v in (centred * centred).sum(1)]
            whitened = centred.astype(float) @ axes.T / spread
            at = pa.array(np.repeat(np.arange(len(entries)), len(values)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(entries))),
                pa.array(deviation, pa.int64()).take(at), pa.array(whitened.ravel()),
                pa.array(np.tile(explained, len(entries)))], ["id", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, component int, deviation bigint, whitened double, explained double")
    return found.select(F.col("id").alias(id_col), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).alias("identity_error"))


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 components of greatest variance."""
    return whiten(table(spark, folder, "embeddings"))
