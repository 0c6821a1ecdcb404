"""Whitening of embedding vectors: uncorrelated components of unit variance.

Embeddings tend to share a few dominant directions, which drown the rest in
any comparison. Whitening projects centred vectors on the leading eigenvectors of their covariance
and divides by the standard deviation along each.

The covariance matrix is never built. A pass over the vectors multiplies it
with a thin block of directions; tasks send back their part of the product,
which Spark adds up, so only that thin block reaches the driver. The block is driven
towards the leading eigenvectors by Chebyshev polynomials of the covariance,
which damp everything below the block's smallest eigenvalue. After each polynomial the
block is made orthogonal and rotated to its own eigenvectors, until what the covariance
does to them differs from a multiple by no more than rounding.

Vectors are integer codes, such as :func:`fixed_point` makes of decimals, so
that counts, sums and distances from the mean are exact on any partitioning.

- The model is fitted on distinct vectors: copies don't pull it towards themselves.
- Vectors that are null, hold a null, or differ in length from most others are left out.
- Directions without variance have no component, so there may be fewer than asked for.
- Entries beyond ``LARGEST`` count as that. A deviation too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salestally.llm.packing import from_bytes, to_bytes
from salestally.llm.staging import staged, unused_name

N_COMPONENTS = 16
#: Directions that are followed besides those asked for; they speed up the others.
SPARE = 16
#: Passes over the vectors between two rotations.
DEGREE = 8
#: Largest difference from an eigenvector that passes, relative to the largest eigenvalue.
TOLERANCE = 1e-14
#: A block is doubled once a polynomial brings it nearer by less than this factor.
SLOW = 1 / 100
#: Entries of a vector beyond this count as this.
LARGEST = 1 << 40
#: Entries that are worked on at once.
BLOCK_ENTRIES = 1 << 18


class Whitening(NamedTuple):
    """A fitted model: ``components`` has a unit column per component, ``variances`` its eigenvalue."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / self.total_variance


def fixed_point(vector: Column, scale: int) -> Column:
    """Decimals as integers, in steps of 1 / ``scale``, rounded down; null where they aren't finite."""
    def code(entry: Column) -> Column:
        value = entry.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), F.floor(value * scale))

    return F.transform(vector, code)


def _codes(vector: Column, size: int) -> Column:
    """The vector with its entries held to ``LARGEST``, or null if it can't be used."""
    held = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("long"))))
    return F.when((F.size(vector) == size) & ~F.exists(vector, F.isnull), held)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def vector_length(df: DataFrame, vector: str) -> int:
    """The length that most vectors have, the larger one of a tie; 0 without vectors."""
    length = F.size(vector).alias("length")
    found = (df.where(F.col(vector).isNotNull()).groupBy(length).count()
             .orderBy(F.desc("count"), F.desc("length")).first())
    return found["length"] if found else 0


def distinct_vectors(df: DataFrame, vector: str, size: int) -> DataFrame:
    """Each vector once, many to a row: n, codes."""
    rows = max(1, BLOCK_ENTRIES // size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = _matrix(batch[0], size)
            parts = [codes[i:i + rows] for i in range(0, len(codes), rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(p) for p in parts], pa.int32()),
                 pa.array([to_bytes(p.ravel()) for p in parts], pa.binary())], names=["n", "codes"])

    codes = df.select(_codes(F.col(vector), size).alias("codes")).where("codes IS NOT NULL").distinct()
    return staged(codes.mapInArrow(pack, "n int, codes binary"), "distinct_vectors")


def _add_up(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part(codes)``, an array of ``kind``, over all blocks of vectors.

    Each task sends one row, the sum over its blocks. One more task adds these up as they come.
    """
    def summed(values: Callable[[pa.RecordBatch], Iterator[np.ndarray]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = chain.from_iterable(map(values, batches))
            for first in islice(found, 1):
                yield pa.RecordBatch.from_arrays([pa.array([sum(found, first).tobytes()], pa.binary())], names=["sums"])
        return run

    parts = blocks.mapInArrow(summed(lambda b: (part(from_bytes(c.as_py(), np.int64)) for c in b["codes"])), "sums binary")
    total = parts.repartition(1).mapInArrow(summed(lambda b: (np.frombuffer(s.as_py(), kind) for s in b["sums"])),
                                            "sums binary")
    return np.frombuffer(total.collect()[0]["sums"], kind)


def exact_sums(blocks: DataFrame, size: int) -> list[int]:
    """The sum of each dimension, from those of its upper and lower bits, which a long always holds."""
    def part(codes: np.ndarray) -> np.ndarray:
        codes = codes.reshape(-1, size)
        return np.concatenate([(codes >> 20).sum(0), (codes & 0xFFFFF).sum(0)])

    upper, lower = _add_up(blocks, part, np.int64).reshape(2, size).tolist()
    return [(u << 20) + low for u, low in zip(upper, lower)]


def _centred(codes: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """Codes less their mean; whole parts are subtracted as integers, so nothing is rounded before."""
    whole = np.array([s // n for s in sums], np.int64)
    return (codes.reshape(-1, len(sums)) - whole) - np.array([s % n / n for s in sums])


def covariance_times(blocks: DataFrame, q: np.ndarray, sums: list[int], n: int) -> tuple[np.ndarray, float]:
    """The product of the vectors' covariance with ``q``, and the covariance's trace, in one pass."""
    def part(codes: np.ndarray) -> np.ndarray:
        x = _centred(codes, sums, n)
        return np.append((x.T @ (x @ q)).ravel(), (x * x).sum())

    cells = _add_up(blocks, part, np.float64) / n
    return cells[:-1].reshape(q.shape), float(cells[-1])


def _rotated(q: np.ndarray, vq: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Orthonormal ``q`` turned to its own eigenvectors (Rayleigh-Ritz): values, vectors, covariance times vectors."""
    small = q.T @ vq
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], q @ turn[:, ::-1], vq @ turn[:, ::-1]


def _damped(times: Callable[[np.ndarray], np.ndarray], values: np.ndarray, q: np.ndarray,
            vq: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to ``q``, a block with these Ritz ``values``.

    On eigenvalues from 0 to the block's smallest value the polynomial stays within 1;
    above, it grows fast. It is scaled so that it is about 1 at the largest value.
    """
    c = max(values[-1], 1e-12 * values[0]) / 2  # centre and half width of the damped interval
    scale = first = c / (values[0] - c)
    before, now = q, (vq - c * q) * (scale / c)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - c * now) * (2 * following / c) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, k: int,
                         seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance and their vectors; ``times(q)`` multiplies it with ``q``.

    A block as wide as the vectors are long needs no polynomial, so doubling ends.
    """
    rng = np.random.default_rng(seed)
    width, q, rest = min(size, k + SPARE), np.zeros((size, 0)), np.inf
    while True:
        q = np.linalg.qr(np.hstack([q, rng.standard_normal((size, width - q.shape[1]))]))[0]
        values, q, vq = _rotated(q, times(q))
        before, rest = rest, np.linalg.norm(vq[:, :k] - q[:, :k] * values[:k], axis=0).max()
        if width == size or rest <= TOLERANCE * size * values[0]:
            return values[:k], q[:, :k]
        if rest > SLOW * before:
            width, rest = min(size, 2 * width), np.inf
        else:
            q = _damped(times, values, q, vq)


def fit(df: DataFrame, vector: str, k: int = N_COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors in column ``vector`` of ``df``."""
    size = vector_length(df, vector)
    nothing = Whitening(0, [0] * size, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    if not size:
        return nothing
    blocks = distinct_vectors(df, vector, size)
    n = blocks.agg(F.sum("n")).first()[0]
    if not n:
        return nothing
    sums = exact_sums(blocks, size)
    values, q = leading_eigenvectors(lambda q: covariance_times(blocks, q, sums, n)[0], size, min(k, size))
    kept = values > 1e-13 * size * max(values[0], 0)
    values, q = values[kept], q[:, kept]
    vq, total = covariance_times(blocks, q, sums, n)
    spread = np.sqrt(values)
    error = np.abs(q.T @ vq / spread / spread[:, None] - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, q, values, total, float(error))


def whiten(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """The usable rows of ``df`` with ``whitened``, an array with a value per component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times n squared, which is a whole number.
    All other columns stay; columns of those two names are replaced.
    """
    size, n = len(model.sums), model.n
    away = np.array([s % n for s in model.sums] if n else [0] * size, np.int64)
    whole = np.array([s // n for s in model.sums] if n else [0] * size, np.int64)

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        codes = _matrix(vectors, size)
        # Integers wrap around, so a sum that fits a long is right whatever happened on the way.
        exact = (n * (codes - whole) - away)
        deviation = (exact * exact).sum(1)
        x = _centred(codes, model.sums, n)
        fits = (x * x).sum(1) * n * n < 2.0 ** 63
        out = x @ model.components / np.sqrt(model.variances)
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * out.shape[1]
        return pa.StructArray.from_arrays([pa.array(deviation, mask=~fits),
                                           pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))],
                                          names=["deviation", "whitened"])

    codes, found = unused_name(df, "codes"), unused_name(df, "found")
    usable = df.withColumn(codes, _codes(F.col(vector), size)).where(F.col(codes).isNotNull() & F.lit(n > 0))
    return (usable.withColumn(found, project(codes))
            .withColumns({c: F.col(found)[c] for c in ("deviation", "whitened")}).drop(codes, found))
