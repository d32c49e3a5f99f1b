"""Whiten embeddings with the exact characteristic polynomial of their scatter.

Vectors are rounded to integers, so their scatter is an integer matrix and its
characteristic polynomial has integer coefficients. These are found modulo many primes by
Hessenberg reduction and put together by the Chinese remainder theorem. All roots are real,
so sign changes of the shifted polynomial count the roots above any point exactly, and
bisection isolates each eigenvalue to any precision. Inverse iteration gives its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Context, Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.shipping import ship_by_value
from courselake.session import materialize

STEPS, OFFSET = 1024, 100_000
#: Decimal digits of eigenvalues and components while they are computed.
DIGITS = 90
#: Sums of products below this are exact in double precision.
EXACT = 2 ** 53
#: Large sums travel in two halves, so that they fit decimal columns.
HALF = 10 ** 19


def primes(product: int) -> list[int]:
    """Primes just below 2**31 whose product exceeds ``product``."""
    found, n = [], 2 ** 31
    while product > 0:
        n -= 1
        odd = n - 1
        twos = (odd & -odd).bit_length() - 1
        odd >>= twos
        # With these bases the test is right for all numbers of this size.
        if n % 2 and all((x := pow(a, odd, n)) in (1, n - 1) or any((x := x * x % n) == n - 1 for _ in range(twos - 1)) for a in (2, 3, 5, 7)):
            found.append(n)
            product //= n
    return found


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial of ``matrix`` modulo the prime ``p``, lowest power first."""
    h, size = matrix.copy(), len(matrix)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if pivot := below[0]:
            h[[k, k + pivot]] = h[[k + pivot, k]]
            h[:, [k, k + pivot]] = h[:, [k + pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % p).sum(1)) % p
    # Each leading block's polynomial follows from those of the smaller blocks.
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, 0] = 1
    for k in range(size):
        weights, run = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * run % p
            run = run * int(h[i, i - 1]) % p if i else run
        parts[k + 1, 1:] = parts[k, :-1]
        parts[k + 1] = (parts[k + 1] - (weights[:, None] * parts[:k + 1] % p).sum(0)) % p
    return parts[size]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest power first, for a positive semidefinite matrix of integers.

    Spark tasks do the primes' shares, which only need the matrix.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    # Coefficients are largest when all eigenvalues are equal.
    moduli = primes(2 * (2 + trace // size) ** size)
    shared = spark.sparkContext.broadcast(matrix)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = batch.column(0).to_pylist()
            found = [polynomial_mod((shared.value % p).astype(np.int64), p).tolist() for p in ps]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "found"])

    rows = spark.createDataFrame(pa.table({"p": pa.array(moduli, pa.int64())})).repartition(max(1, len(moduli) // 64))
    whole = math.prod(moduli)
    total = [0] * (size + 1)
    for p, found in rows.mapInArrow(shares, "p long, found array<long>").collect():
        rest = whole // p
        unit = rest * pow(rest, -1, p)
        total = [t + unit * f for t, f in zip(total, found, strict=True)]
    return [t % whole - (whole if t % whole > whole // 2 else 0) for t in total]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots exceed ``at``, for a polynomial that has real roots only.

    They are the positive roots of the polynomial moved by ``at``, as many as its
    coefficients change sign.
    """
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += at * moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[1:], signs, strict=False))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The largest positive roots times 2**``bits``, rounded up, with their multiplicities.

    They add up to ``count`` roots or more, unless there are fewer positive ones.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - i) for i, c in enumerate(polynomial)]
    top = max(1, -scaled[-2] if degree else 1)
    found, open_parts = [], [(0, top, roots_above(scaled, 0), 0)]
    while open_parts:
        low, high, above_low, above_high = open_parts.pop()
        if above_low == above_high or above_high >= count:
            continue
        middle = (low + high) // 2
        if high - low == 1:
            found.append((high, above_low - above_high))
        elif above_low - above_high == 1:
            # Each root above changes the sign once, so the sign tells on which side this one lies.
            value = 0
            for c in reversed(scaled):
                value = value * middle + c
            value = -value if above_high % 2 else value
            open_parts.append((low, middle, above_low, above_high) if value >= 0 else (middle, high, above_low, above_high))
        else:
            above = roots_above(scaled, middle)
            open_parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: Decimal, size: int) -> np.ndarray:
    """``size`` orthonormal columns that ``matrix`` stretches by ``root``, by inverse iteration."""
    with localcontext(Context(prec=DIGITS)):
        rest = np.vectorize(Decimal, otypes=[object])(matrix) - np.diag([root] * len(matrix))
        draw = np.random.default_rng(1).integers(1, 1000, (len(matrix), size))
        found = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(draw)
        least = max(abs(rest).max(), Decimal(1)) * Decimal(10) ** (10 - DIGITS)
        steps = []
        for k in range(len(rest)):
            pivot = k + int(np.argmax(abs(rest[k:, k])))
            rest[[k, pivot]] = rest[[pivot, k]]
            rest[k, k] = rest[k, k] if abs(rest[k, k]) > least else least
            factor = rest[k + 1:, k] / rest[k, k]
            rest[k + 1:, k:] -= factor[:, None] * rest[k, k:]
            steps.append((pivot, factor))
        for _ in range(3):
            for k, (pivot, factor) in enumerate(steps):
                found[[k, pivot]] = found[[pivot, k]]
                found[k + 1:] -= factor[:, None] * found[k]
            for k in reversed(range(len(rest))):
                found[k] = (found[k] - (rest[k, k + 1:, None] * found[k + 1:]).sum(0)) / rest[k, k]
            for i in range(size):
                for j in range(i):
                    found[:, i] -= (found[:, i] * found[:, j]).sum() * found[:, j]
                found[:, i] /= (found[:, i] * found[:, i]).sum().sqrt()
        return found.astype(float)


def components(spark, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """The largest eigenvalues above 0, falling, and their unit eigenvectors as columns."""
    bits = 128
    roots = largest_roots(characteristic_polynomial(spark, matrix), count, bits)
    roots = sorted(roots, reverse=True)
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with localcontext(Context(prec=DIGITS)):
                spaces = [null_space(shared.value, Decimal(root) / 2 ** bits, size).T.tolist()
                          for root, size in zip(batch["root"].to_pylist(), batch["size"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["place"], pa.array(spaces, pa.list_(pa.list_(pa.float64())))], ["place", "vectors"])

    rows = pa.table({"place": pa.array(range(len(roots)), pa.int64()), "root": pa.array([str(r) for r, _ in roots], pa.string()),
                     "size": pa.array([m for _, m in roots], pa.int64())})
    solved = spark.createDataFrame(rows).repartition(max(1, len(roots)), "place").mapInArrow(solve, "place long, vectors array<array<double>>")
    vectors = [v for row in sorted(solved.collect()) for v in row.vectors]
    values = [root / 2 ** bits for root, size in roots for _ in range(size)]
    return values[:count], np.array(vectors[:count]).reshape(-1, len(matrix)).T


def whole_numbers(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of ``size`` entries as rows of integers."""
    return np.floor(vectors.flatten().to_numpy().reshape(-1, size) * STEPS).astype(np.int64) + OFFSET


def column_sums(vectors: DataFrame) -> tuple[int, int, list[int]]:
    """The most frequent length of the vectors (the larger of equally frequent ones), their number and the sums of their entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = {}, {}
        for batch in batches:
            sizes = batch["vector"].value_lengths()
            for size in sizes.unique().to_pylist():
                x = whole_numbers(batch["vector"].filter(pa.compute.equal(sizes, size)), size)
                counts[size] = counts.get(size, 0) + len(x)
                sums[size] = sums.get(size, 0) + x.sum(0).astype(object)
        rows = [(size, n, i, total) for size, n in counts.items() for i, total in enumerate(sums[size])]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.int32(), pa.decimal128(38)), strict=True)],
                                         ["size", "n", "at", "total"])

    sums = materialize(vectors.mapInArrow(add, "size int, n long, at int, total decimal(38,0)"), "column-sums")
    size = sums.where("at = 0").groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if size is None:
        return 0, 0, []
    rows = sums.where(F.col("size") == size["size"]).groupBy("at").agg(F.sum("total").alias("total")).collect()
    return size["size"], size["n"], [int(r.total) for r in sorted(rows)]


def scatter(vectors: DataFrame, size: int, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``n`` squared times the covariance of the vectors, all integers, and what centres them.

    Entries are centred on their rounded mean before they are multiplied; the second array
    has these means, the third what remains of the sums. That remainder is taken off in
    whole numbers, so the result equals centring on the exact mean.
    """
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    left = np.array([s - n * int(m) for s, m in zip(sums, middle, strict=True)], object)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), object)
        for batch in batches:
            y = whole_numbers(batch["vector"], size) - middle
            exact = len(y) * int(np.abs(y).max(initial=0)) ** 2 < EXACT
            y = y.astype(float if exact else object)
            total = total + ((y.T @ y).astype(np.int64).astype(object) if exact else y.T @ y)
        high, low = zip(*(divmod(int(v), HALF) for v in total[upper]), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(high, pa.decimal128(38)), pa.array(low, pa.decimal128(38))],
                                         ["i", "j", "high", "low"])

    parts = vectors.mapInArrow(multiply, "i long, j long, high decimal(38,0), low decimal(38,0)")
    products = np.zeros((size, size), object)
    for i, j, high, low in parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        products[i, j] = products[j, i] = int(high) * HALF + int(low)
    return n * products - np.outer(left, left), middle, left


def whiten(rows: DataFrame, count: int = 8, vector_col: str = "embedding") -> DataFrame:
    """``rows`` with their vectors whitened on the ``count`` largest principal components.

    Adds ``n``, the number of vectors; ``deviation``, n squared times the squared distance
    from the mean (exact); ``whitened`` and ``explained``, one number for each component and
    the share of the variance it has; ``identity_error``, how far the covariance of all
    whitened vectors is from the identity. Entries count in steps of 1/1024, rounded down.

    Rows whose vector is null, empty, or has null or non-finite entries (or such beyond
    2**38) are left out, as are vectors of another length than most have. Components
    without variance are left out too, so ``whitened`` can be shorter or empty. Repeated
    rows all count. Columns named like the new ones are replaced, all others stay.
    """
    spark, added = rows.sparkSession, ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = rows.drop(*(c for c in added if c != vector_col))
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.where((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2 ** 38, F.lit(False))))
    size, n, sums = column_sums(usable.select(vector.alias("vector")))
    usable = usable.where(F.size(vector) == size)
    values, directions, middle, left, trace = [], np.zeros((size, 0)), np.zeros(size, np.int64), np.zeros(size, object), 1
    if n:
        matrix, middle, left = scatter(usable.select(vector.alias("vector")), size, n, sums)
        trace = int(np.trace(matrix))
        values, directions = components(spark, matrix, count) if trace else ([], directions)
    scale = directions * (n / np.sqrt(np.array(values)))
    rest = (left / max(n, 1)).astype(float)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = whole_numbers(batch.column(batch.num_columns - 1), size) - middle
            most = int(np.abs(y).max(initial=0))
            whole = y if size * most * max(most, *map(abs, left)) < 2 ** 62 else y.astype(object)
            squares, mixed = (whole * whole).sum(1).astype(object), (whole * left.astype(whole.dtype)).sum(1).astype(object)
            deviation = n * n * squares - 2 * n * mixed + int((left * left).sum())
            whitened = (y - rest) @ scale
            edges = pa.array(np.arange(len(y) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(deviation.tolist(), pa.decimal128(38)), pa.ListArray.from_arrays(edges, pa.array(whitened.ravel()))],
                [*batch.schema.names[:-1], "deviation", "whitened"])

    names = [c for c in rows.columns]
    held = usable.select(F.struct(*names).alias("row"), vector.alias("vector"))
    kind = held.schema["row"].dataType.simpleString()
    held = materialize(held.mapInArrow(project, f"row {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    error = 0.0
    if pairs:
        found = held.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))
    explained = F.array(*(F.lit(v / trace) for v in values)).cast("array<double>")
    return held.select("row.*", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                       F.lit(float(error)).alias("identity_error"))


ship_by_value(__name__)
