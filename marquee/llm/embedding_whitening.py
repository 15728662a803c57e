"""Whitening of embeddings, with covariances recovered from squares alone.

The square of a sum holds the product of its terms, so the covariance of two dimensions
is half of what the variance of their sum exceeds their own variances by.  The squares
are added up as whole numbers, in any order and on any number of machines, with the same
exact result.  The covariance matrix that they give has the size of a vector, whatever
the number of rows, and its eigenvectors are found on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table, saved

# Entries are kept as whole numbers: their 64th parts, moved above zero.
STEPS = 64
OFFSET = 1_000_000
# Larger entries would leave the range in which squares are added up exactly.
LARGEST_ENTRY = 2.0**40
COMPONENTS = 16

WHITENED = (
    "vec_id long, n long, deviation decimal(38,0), whitened array<double>, "
    "explained array<double>, identity_error double"
)


@dataclass
class Whitening:
    """What whitens the vectors of one length.

    ``center`` is the mean of each dimension rounded to a whole number, and ``rest`` is what
    the sum of a dimension exceeds ``n * center`` by, so that no value loses a digit.
    """

    n: int
    center: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.center) - self.rest / self.n) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int]:
        """Per vector, the sum over its dimensions of (n * x - sum) squared, exactly."""
        y = exact(x - self.center, self.n)
        rest = self.rest.astype(y.dtype)
        squares, products = (y * y).sum(1).tolist(), (y * rest).sum(1).tolist()
        fixed = sum(int(r) ** 2 for r in self.rest)
        return [
            self.n**2 * int(s) - 2 * self.n * int(p) + fixed for s, p in zip(squares, products, strict=True)
        ]


def exact(y: np.ndarray, factor: int = 1) -> np.ndarray:
    """``y`` in a type in which squares of sums of two entries, and products of an entry with
    ``factor``, add up over the whole array without overflow."""
    largest = int(np.abs(y).max(initial=0))
    safe = max(4 * largest * largest, largest * factor) * max(y.size, 1) < 2**62
    return y if safe else y.astype(object)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole numbers, of rows whose vector has only usable entries."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST_ENTRY))
    whole = F.transform(vector, lambda v: F.floor(v * STEPS) + OFFSET)
    return rows.filter(F.col("embedding").isNotNull() & usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.when(usable, whole).alias("x")
    )


def matrices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in the column, matrix) for each length of the column's vectors."""
    lengths = np.diff(column.offsets.to_numpy())
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        part = column.take(pa.array(places))
        yield int(length), places, part.flatten().to_numpy().reshape(len(places), length)


def added_up(vectors: DataFrame, values: Callable[[int, np.ndarray], np.ndarray], kind: str) -> list:
    """Rows (length, place, total): the arrays that ``values`` gives for parts of the vectors of
    one length, added up over all of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in matrices(batch.column("x")):
                part = values(length, x)
                totals[length] = totals[length] + part if length in totals else part
        for length, total in totals.items():
            as_type = pa.float64() if kind == "double" else pa.decimal128(38, 0)
            cells = total.tolist() if kind == "double" else [Decimal(int(v)) for v in total]
            columns = [pa.array([length] * len(cells)), pa.array(range(len(cells))), pa.array(cells, as_type)]
            yield pa.RecordBatch.from_arrays(columns, ["length", "place", "total"])

    parts = vectors.select("x").mapInArrow(partial, f"length long, place long, total {kind}")
    return parts.groupBy("length", "place").agg(F.sum("total").alias("total")).collect()


def by_length(rows: list) -> dict[int, list]:
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r["length"], r["place"])):
        found.setdefault(row["length"], []).append(row["total"])
    return found


def squares_of_sums(y: np.ndarray) -> np.ndarray:
    """Sums over the rows of y[i]**2 for each i, then of (y[i] + y[j])**2 for each i < j."""
    y = exact(y)
    pairs = [((y[:, i + 1 :] + y[:, i : i + 1]) ** 2).sum(0) for i in range(y.shape[1])]
    return np.concatenate([(y * y).sum(0), *pairs]).astype(object)


def covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, each entry rounded once, from the result of ``squares_of_sums``.

    A variance times n*n is n times the sum of squares less the square of the sum.
    """
    size = len(rest)
    own = [n * int(squares[i]) - rest[i] ** 2 for i in range(size)]
    matrix = np.diag([v / n**2 for v in own])
    place = size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * int(squares[place]) - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            place += 1
    return matrix


def learn_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """For each length of ``x``, the whitening of its first components.

    Directions in which the vectors do not vary have no component.
    """
    models = {}
    # The count comes last, behind the sums of the dimensions.
    sums = by_length(
        added_up(vectors, lambda _, x: np.append(exact(x - OFFSET).sum(0), len(x)).astype(object), "decimal(38,0)")
    )
    centers, rests, counts = {}, {}, {}
    for length, (*total, n) in sums.items():
        counts[length] = n = int(n)
        whole = [round(int(t) / n) for t in total]
        centers[length] = np.array(whole, np.int64) + OFFSET
        rests[length] = [int(t) - n * w for t, w in zip(total, whole, strict=True)]
    squares = by_length(
        added_up(vectors, lambda length, x: squares_of_sums(x - centers[length]), "decimal(38,0)")
    )
    for length, n in counts.items():
        matrix = covariance(n, rests[length], squares[length])
        values, axes = np.linalg.eigh(matrix)
        values, axes = values[::-1], axes[:, ::-1]
        varied = values > values[0] * length * np.finfo(float).eps * 8
        values, axes = values[varied][:components], axes[:, varied][:, :components]
        rest = np.array(rests[length], np.int64)
        models[length] = Whitening(
            n, centers[length], rest, axes / np.sqrt(values), values / max(np.trace(matrix), np.finfo(float).tiny)
        )

    def products(length: int, x: np.ndarray) -> np.ndarray:
        white = models[length].project(x)
        return (white.T @ white).ravel()

    for length, total in by_length(added_up(vectors, products, "double")).items():
        size = models[length].axes.shape[1]
        found = np.array(total).reshape(size, size) / counts[length]
        models[length].identity_error = float(np.abs(found - np.eye(size)).max(initial=0))
    return models


def whitened(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector, whitened: vec_id, n, deviation, whitened, explained, identity_error.

    Vectors are first rounded down to 64ths.  Means and covariances are those of the ``n``
    distinct rounded vectors, so repeated vectors do not weigh more.  ``whitened`` holds up to
    ``components`` values, those of the directions of largest variance first; over the distinct
    vectors they have variance 1 and no covariance, but for ``identity_error``.  ``explained`` is each
    direction's share of the total variance.  ``deviation`` is the exact sum of
    (n * entry - sum of the dimension) squared.

    Rows are left out when the vector is null or empty, or holds a null, a non-finite entry or
    one of 2**40 or more.  Vectors of different lengths are whitened apart.  If all vectors are
    equal, nothing varies and ``whitened`` is empty.  Null and repeated vec_ids keep their rows.
    """
    vectors = whole_vectors(rows)
    models = learn_whitening(saved(vectors.select("x").distinct(), "distinct_vectors"), components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, x in matrices(batch.column("x")):
                model, count = models[length], len(places)
                repeated = [model.explained.tolist()] * count
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(pa.array(places)),
                        pa.array([model.n] * count, pa.int64()),
                        pa.array([Decimal(v) for v in model.deviation(x)], pa.decimal128(38, 0)),
                        pa.array(model.project(x).tolist(), pa.list_(pa.float64())),
                        pa.array(repeated, pa.list_(pa.float64())),
                        pa.array([model.identity_error] * count, pa.float64()),
                    ],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(apply, WHITENED)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings, one row per vector and component: vec_id, component (from 1), n,
    deviation (null where it exceeds a long), whitened, explained, identity_error."""
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    rows = whitened(read_table(spark, base_dir, "embeddings"))
    return rows.select("vec_id", "n", "deviation", "identity_error", values).select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "value.whitened",
        "value.explained",
        "identity_error",
    )
