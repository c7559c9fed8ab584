"""Whitening of embeddings: centred, uncorrelated and of equal spread along the main components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.
Each step multiplies X by a vector v of the row space, and the result u by the transpose
of X.  Both products run in one pass over the vectors, and a task returns only sums.  Every
new u and v is made orthogonal to all earlier ones.  A left vector u has an entry for each
row and is never stored: it is X times a short vector that is kept instead.  The singular
values and right vectors of the small bidiagonal matrix give the deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .vectors import integer_rows, sum_over_tasks, usual_width

COMPONENTS = 8
#: Entries are counted in steps of 1 / SCALE, from SHIFT.
SCALE = 1024
SHIFT = 100_000
#: Entries of this size once scaled count as non-finite.
LIMIT = 1 << 31
#: Rows that a task multiplies at once.
ROWS = 4096
#: Directions with less than this part of the whole deviation count as empty.
EMPTY = 1e-10
#: Components have converged when what is left of them is below this part of the largest.
PRECISION = 1e-14


@dataclass
class Whitening:
    count: int
    sums: np.ndarray  # of the integer entries, by dimension
    components: np.ndarray  # one column each, of unit length
    variances: np.ndarray  # along the components, falling
    total: float  # variance over all dimensions


def integer_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    places, rows = integer_rows(column, width, SCALE, LIMIT)
    return places, rows + SHIFT


def centred_blocks(columns: Iterator[pa.Array], width: int, count: int, sums: np.ndarray) -> Iterator[np.ndarray]:
    for column in columns:
        rows = integer_vectors(column, width)[1]
        for first in range(0, len(rows), ROWS):
            # The numerator is exact, so that the shift costs no digits.
            yield (count * rows[first : first + ROWS] - sums) / count


def orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(
    multiply: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], width: int, wanted: int, total: float
) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values and right singular vectors of X, the largest ``wanted`` at least.

    ``multiply(t, Y)`` returns, for w = Xt, the square of w's length, (XY)'w and X'w.
    ``total`` is the sum of all squared singular values.  The steps end when the wanted
    vectors have converged and what is left of ``total`` is too small for another vector as
    long, or when they span all dimensions.
    """
    random = np.random.default_rng(0)
    scale = np.sqrt(total)
    right = np.zeros((width, 0))  # v: orthonormal vectors of the row space
    short = np.zeros((width, 0))  # y: u = Xy are orthonormal
    back = np.zeros((width, 0))  # X'u
    diagonal: list[float] = []
    above: list[float] = []
    vector, beta = random.standard_normal(width), 0.0
    vector /= np.linalg.norm(vector)
    while True:
        left = vector - beta * short[:, -1] if beta else vector
        for _ in range(2):
            square, along, image = multiply(left, short)
            left, image = left - short @ along, image - back @ along
            rest = square - along @ along
            if rest > square / 2:
                break
        alpha = np.sqrt(max(rest, 0.0))
        alpha = alpha if alpha > EMPTY * scale else 0.0
        right = np.column_stack([right, vector])
        short = np.column_stack([short, left / alpha if alpha else np.zeros(width)])
        back = np.column_stack([back, image / alpha if alpha else np.zeros(width)])
        diagonal.append(alpha)
        steps = len(diagonal)
        following = orthogonal(back[:, -1], right)
        beta = float(np.linalg.norm(following))
        if steps == width or steps % 4 == 0:
            small = np.diag(diagonal) + np.diag(above, 1)
            lefts, values, rights = np.linalg.svd(small)
            squares = values**2
            converged = (beta * np.abs(lefts[-1, :wanted]) <= PRECISION * values[0]).all()
            missed = total - squares.sum() >= squares[min(wanted, steps) - 1]
            if steps == width or (steps >= wanted and converged and not missed):
                return squares, right @ rights.T
        if beta <= EMPTY * scale:  # nothing new is reached from here: go on in any other direction
            following, beta = orthogonal(random.standard_normal(width), right), 0.0
        vector = following / np.linalg.norm(following)
        above.append(beta)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the components along which all usable vectors of ``column`` vary most.

    Null vectors and those with null or non-finite entries do not count, nor do vectors of
    another width than most.  Vectors that vary in fewer directions than ``components`` have
    as many components as directions; a table without vectors has none.
    """
    width = usual_width(vectors, column)

    def count(columns: Iterator[pa.Array]) -> np.ndarray:
        found = np.zeros(width + 1, np.int64)
        for values in columns:
            rows = integer_vectors(values, width)[1]
            found += np.append(rows.sum(axis=0), len(rows))
        return found

    *sums, rows = sum_over_tasks(vectors, column, width + 1, count, "long").tolist() if width else [0]
    n, sums = rows, np.array(sums, np.int64)
    nothing = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    if not n:
        return nothing

    def spread(columns: Iterator[pa.Array]) -> np.ndarray:
        return np.array([sum(float((block**2).sum()) for block in centred_blocks(columns, width, n, sums))])

    total = float(sum_over_tasks(vectors, column, 1, spread, "double")[0])
    if not total:
        return nothing

    def multiply(left: np.ndarray, short: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        known = short.shape[1]

        def products(columns: Iterator[pa.Array]) -> np.ndarray:
            found = np.zeros(1 + known + width)
            for block in centred_blocks(columns, width, n, sums):
                image = block @ left
                found += np.concatenate([[image @ image], (block @ short).T @ image, block.T @ image])
            return found

        found = sum_over_tasks(vectors, column, 1 + known + width, products, "double")
        return found[0], found[1 : 1 + known], found[1 + known :]

    squares, directions = bidiagonalise(multiply, width, min(components, width), total)
    kept = int((squares[:components] > (EMPTY * EMPTY) * total).sum())
    return Whitening(n, sums, directions[:, :kept], squares[:kept] / n, total / n)


def projection(whitening: Whitening) -> np.ndarray:
    return whitening.components / np.sqrt(whitening.variances)


def whiten(vectors: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, the projections on the components, each of variance 1, and ``deviation``.

    ``deviation`` is the exact sum of ``(count * entry - sum of entries) ** 2`` over the
    dimensions, or null where a long cannot hold it.  Rows without a usable vector are
    dropped.  Columns of these names are replaced.
    """
    width, n, sums = len(whitening.sums), whitening.count, whitening.sums
    matrix = projection(whitening)

    def project(column: pa.Array) -> pa.Array:
        places, rows = integer_vectors(column, width)
        apart = n * rows - sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 - 2.0**20
        deviation = np.zeros(len(column), np.int64)
        deviation[places] = (apart**2).sum(axis=1)
        unknown = np.ones(len(column), bool)
        unknown[places] = ~fits
        usable = np.zeros(len(column), np.int64)
        usable[places] = 1
        offsets = np.append(0, np.cumsum(usable * matrix.shape[1])).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(((apart / n) @ matrix).ravel() if n else np.zeros(0)))
        return pa.StructArray.from_arrays(
            [pa.array(deviation, mask=unknown), values, pa.array(usable == 1)], names=["deviation", "whitened", "usable"]
        )

    found = F.arrow_udf(project, "struct<deviation:long,whitened:array<double>,usable:boolean>")(F.col(column))
    return (
        vectors.withColumn("__found", found)
        .where("__found.usable")
        .withColumns({"deviation": F.col("__found.deviation"), "whitened": F.col("__found.whitened")})
        .drop("__found")
    )


def identity_error(vectors: DataFrame, whitening: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute entry."""
    width, n, sums = len(whitening.sums), whitening.count, whitening.sums
    matrix = projection(whitening)
    size = matrix.shape[1]
    if not size:
        return 0.0

    def moments(columns: Iterator[pa.Array]) -> np.ndarray:
        found = np.zeros(size * size + size)
        for block in centred_blocks(columns, width, n, sums):
            white = block @ matrix
            found += np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])
        return found

    found = sum_over_tasks(vectors, column, size * size + size, moments, "double") / n
    mean = found[size * size :]
    return float(np.abs(found[: size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, root: str, components: int = COMPONENTS) -> DataFrame:
    """Whiten the stored embeddings: one row per vector and component, with how well the components fit."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    found = fit_whitening(vectors, components=components)
    error = identity_error(vectors, found)
    explained = F.array(*[F.lit(float(v / found.total)) for v in found.variances]).cast("array<double>")
    return whiten(vectors, found).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
