"""Whitens vectors by the exact eigenvalues of their covariance.

Vectors are put on a grid, so their scatter matrix holds whole numbers and is
summed without rounding. Its characteristic polynomial is computed modulo many
primes, from a Hessenberg form each, and put together by Chinese remaindering.
All roots of it are real, so the changes of sign after a shift count exactly how
many lie above a point; halving finds each one to 64 bits. The components
follow by inverse iteration in long fixed-point numbers.

Spark sums the scatter over the vectors and deals primes and components to
tasks. For d dimensions the work grows about as d**4; the driver holds d * d numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from beatwise.llm.neighbours import matrix

#: Numbers are multiplied in pieces of so many bits, so many rows at a time: the sums are exact in doubles.
PIECE, ROWS = 20, 1 << 12
#: Sums leave a task in pieces of so many bits.
PART = 60
PRIMES_IN_TASK = 16
#: Significant bits of an eigenvalue.
BITS = 64


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``components`` are unit rows, ``values`` their variances.

    ``n`` vectors have the ``sums`` on the grid of ``scale`` steps a unit.
    ``explained`` is each variance's share of all; ``error`` is the largest
    entry by which the whitened vectors' covariance differs from the identity.
    """

    scale: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    error: float


def usable(embedding: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(embedding) > 0), F.lit(False))


def fit(vectors: DataFrame, embedding: str = "embedding", scale: int = 64, components: int = 32) -> Whitening | None:
    """Learn from all usable vectors; repeated rows count each.

    Vectors that are null, empty, of another length than most, or hold null or
    non-finite entries are left out; without any other there is no model. A
    direction in which the vectors don't differ has no component.
    """
    rows = vectors.select(F.col(f"`{embedding}`").cast("array<double>").alias("v")).where(usable("v"))
    width = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if width is None:
        return None
    d = width["size"]
    parts = rows.where(F.size("v") == d).mapInArrow(_scatter(d, scale), "place int, part int, value long")
    total = np.zeros((d + 1) ** 2, object)
    for r in parts.groupBy("place", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        total[r["place"]] += int(r["value"]) << PART * r["part"]
    total = total.reshape(d + 1, d + 1)
    total = np.triu(total) + np.triu(total, 1).T
    n, sums = total[0, 0], total[0, 1:]
    covariance = n * total[1:, 1:] - np.outer(sums, sums)  # times n * n
    trace = int(np.trace(covariance))
    found = _eigen(vectors.sparkSession, covariance, components) if trace else []
    values = np.array([v / (n * n) for v, _ in found])
    axes = np.array([a for _, a in found]).reshape(len(found), d)
    white = axes / np.sqrt(values)[:, None]
    error = np.abs(white @ (covariance / (n * n)).astype(np.float64) @ white.T - np.eye(len(found))).max(initial=0.0)
    return Whitening(scale, n, tuple(sums), axes, values, values * (n * n / trace if trace else 0), float(error))


def apply(vectors: DataFrame, model: Whitening, embedding: str = "embedding") -> DataFrame:
    """Keep the vectors that :func:`fit` can use, and append ``whitened`` and ``deviation``.

    ``whitened`` is an array with an entry for each component. ``deviation`` is the squared distance from the mean on
    the grid, times the square of the number of vectors, exactly (null if that is no long). Columns with these names are replaced.
    """
    new = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    kept = [f for f in vectors.schema.fields if f.name.lower() not in {"whitened", "deviation"}]
    source = vectors.select(*[vectors[f"`{f.name}`"] for f in kept], F.col(f"`{embedding}`").cast("array<double>").alias("vector to whiten"))
    source = source.where(usable("vector to whiten") & (F.size("vector to whiten") == len(model.sums)))
    schema = T.StructType([*kept, *new])
    middle = [round(s / model.n) if abs(s) < 1 << 50 else s // model.n for s in model.sums]
    rest = np.array([s - m * model.n for s, m in zip(model.sums, middle, strict=True)], object)
    middle = np.array(middle, np.float64)
    white = (model.components / np.sqrt(model.values)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                off = np.floor(model.scale * matrix(part.column("vector to whiten"))) - middle
                flat = ((off - (rest / model.n).astype(np.float64)) @ white).ravel()
                small = np.abs(off).max() < 1 << 20 and model.n < 1 << 36
                whole = off.astype(np.int64) if small else np.array([[int(x) for x in row] for row in off], object)
                squares, cross = (whole * whole).sum(1).astype(object), (whole * (rest.astype(np.int64) if small else rest)).sum(1).astype(object)
                deviation = model.n**2 * squares - 2 * model.n * cross + (rest * rest).sum()
                deviation = pa.array([x if x < 1 << 63 else None for x in deviation.tolist()], pa.int64())
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * white.shape[1])
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), pa.ListArray.from_arrays(offsets, pa.array(flat)), deviation], schema.names)

    return source.mapInArrow(run, schema)


def _scatter(d: int, scale: int):
    """Sums of products of all entries on the grid, and of a first entry that is always 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d + 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                left = np.floor(scale * matrix(batch.slice(at, ROWS).column(0)))
                left = np.column_stack([np.ones(len(left)), left])
                pieces = []
                while not pieces or left.any():
                    high = np.trunc(left / (1 << PIECE))
                    pieces.append(left - high * (1 << PIECE))
                    left = high
                for i, one in enumerate(pieces):
                    for j, two in enumerate(pieces):
                        total += (one.T @ two).astype(np.int64).astype(object) << PIECE * (i + j)
        rows = []
        for i, j in zip(*np.triu_indices(d + 1)):
            left, part = abs(total[i, j]), 0
            while left:
                value = left & ((1 << PART) - 1)
                rows.append((i * (d + 1) + j, part, value if total[i, j] > 0 else -value))
                left, part = left >> PART, part + 1
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))], ["place", "part", "value"])

    return run


def primes() -> Iterator[int]:
    """Primes below 2**31, the largest first."""
    odd = np.arange(3, 1 << 16, 2)
    return (p for p in range((1 << 31) - 1, 1 << 30, -2) if (p % odd).all())


def polynomials(whole: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, that of the highest power first."""
    d = len(whole)
    a = np.stack([(whole % int(p)).astype(np.int64) for p in moduli])
    p, every = moduli[:, None], np.arange(len(moduli))
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(1)
        for rows in (True, False):
            view = a if rows else a.transpose(0, 2, 1)
            held = view[every, pivot].copy()
            view[every, pivot] = view[:, k + 1]
            view[:, k + 1] = held
        times = a[:, k + 2 :, k] * _inverse(a[:, k + 1, k], moduli)[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - times[:, :, None] * a[:, k + 1, None, :] % p[:, :, None]) % p[:, :, None]
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * times[:, None, :] % p[:, :, None]).sum(2)) % p
    found = np.zeros((d + 1, len(moduli), d + 1), np.int64)  # of the leading k rows and columns, from the constant up
    found[0, :, 0] = 1
    for k in range(1, d + 1):
        found[k, :, 1:] = found[k - 1, :, :-1]
        below = np.ones(len(moduli), np.int64)
        for i in range(k - 1, -1, -1):
            found[k] = (found[k] - (a[:, i, k - 1] * below % moduli)[:, None] * found[i] % p) % p
            below = below * a[:, i, i - 1] % moduli if i else below
    return found[d, :, ::-1]


def _inverse(x: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    power, left, x = np.ones_like(x), moduli - 2, x.copy()
    while left.any():
        power = np.where(left & 1, power * x % moduli, power)
        x, left = x * x % moduli, left >> 1
    return power


def _eigen(spark, whole: np.ndarray, components: int) -> list[tuple[float, np.ndarray]]:
    """The largest eigenvalues other than 0 of a matrix without negative ones, and their unit eigenvectors."""
    d, trace = len(whole), int(np.trace(whole))
    # Elementary symmetric functions of numbers that aren't negative are largest when all are equal.
    most = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    moduli = list(islice(primes(), 2 + most.bit_length() // 30))
    slices = -(-len(moduli) // PRIMES_IN_TASK)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                own = np.array(moduli[i::slices])
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(polynomials(whole, own)), pa.list_(pa.int64()))], ["prime", "terms"])

    rows = spark.range(0, slices, 1, slices).mapInArrow(remainders, "prime long, terms array<long>").collect()
    product = math.prod(r["prime"] for r in rows)
    terms = [0] * (d + 1)
    for r in rows:
        others = product // r["prime"]
        unit = others * pow(others, -1, r["prime"])
        terms = [(t + unit * x) % product for t, x in zip(terms, r["terms"], strict=True)]
    terms = [t if k % 2 == 0 or not t else t - product for k, t in enumerate(terms)]  # signs alternate
    while terms[-1] == 0:  # a root 0
        terms.pop()
    count = min(components, len(terms) - 1)

    def axes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                root, bits, first, last = eigenvalue(terms, i, trace)
                axis = null_space(whole, root, bits, last - first)[:, i - first]
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([root / (1 << bits)]), pa.array([axis])], ["id", "root", "axis"])

    rows = spark.range(0, count, 1, count).mapInArrow(axes, "id long, root double, axis array<double>").orderBy("id").collect()
    return [(r["root"], np.array(r["axis"])) for r in rows]


def roots_above(terms: list[int], point: int, bits: int) -> int:
    """How many roots are larger than ``point / 2**bits``, of a polynomial all of whose roots are real."""
    q = [t << bits * k for k, t in enumerate(terms)]
    for end in range(len(q), 1, -1):
        for j in range(1, end):
            q[j] += point * q[j - 1]
    signs = [t > 0 for t in q if t]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _above(terms: list[int], point: int, bits: int) -> bool:
    """Whether the polynomial is positive at ``point / 2**bits``."""
    value = 0
    for k, t in enumerate(terms):
        value = value * point + (t << bits * k)
    return value > 0


def eigenvalue(terms: list[int], which: int, most: int) -> tuple[int, int, int, int]:
    """The root with ``which`` larger ones: (root, bits, first, last), as ``root / 2**bits``.

    Roots ``first`` to ``last`` (excluded) are equal to it in all their bits.
    """
    size = most.bit_length()
    while roots_above(terms, 1 << max(size, 0), max(-size, 0)) <= which:
        size -= 1
    bits = max(0, BITS - size)
    low, high = 1 << size + bits, 1 << size + bits + 1
    first, last = roots_above(terms, high, bits), roots_above(terms, low, bits)
    while high - low > 1:
        middle = (low + high) // 2
        if last - first == 1:  # the sign tells as much
            up = _above(terms, middle, bits) == (first % 2 == 1)
            low, high = (middle, high) if up else (low, middle)
            continue
        count = roots_above(terms, middle, bits)
        if count > which:
            low, last = middle, count
        else:
            high, first = middle, count
    return high, bits, first, last


def null_space(whole: np.ndarray, root: int, bits: int, size: int) -> np.ndarray:
    """Unit columns that ``whole`` only stretches, by about ``root / 2**bits``; the largest entry of each is positive."""
    d = len(whole)
    fine = bits + 2 * BITS + max(int(abs(x)).bit_length() for x in whole.ravel())
    a = whole << fine
    a[np.arange(d), np.arange(d)] -= root << fine - bits
    unit = 1 << fine
    steps = []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        times = (a[k + 1 :, k] << fine) // a[k, k]
        a[k + 1 :, k:] -= times[:, None] * a[k, k:] >> fine
        steps.append((pivot, times))
    found = np.array([[int(x) for x in row] for row in np.random.default_rng(7).integers(1 << 30, 1 << 31, (d, size))], object) * unit
    for _ in range(3):
        for k, (pivot, times) in enumerate(steps):
            found[[k, pivot]] = found[[pivot, k]]
            found[k + 1 :] -= times[:, None] * found[k] >> fine
        for k in range(d - 1, -1, -1):
            known = (a[k, k + 1 :, None] * found[k + 1 :]).sum(0) if k < d - 1 else 0
            found[k] = ((found[k] << fine) - known) // a[k, k]
        found = found * unit // np.abs(found).max(0)
    axes = np.linalg.qr((found / unit).astype(np.float64))[0]
    return axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(size)])
