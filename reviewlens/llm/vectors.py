"""Embedding columns as integer matrices, and sums over all of them.

Tasks read vectors from Arrow batches as numpy matrices.  What a task works out has a
fixed size, and Spark adds it up cell by cell, so nothing on the driver grows with the
number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_width(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have (the smaller on a tie), 0 without vectors."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("width")).count()
    first = sizes.where("width > 0").orderBy(F.desc("count"), "width").first()
    return first["width"] if first else 0


def integer_rows(column: pa.Array, width: int, scale: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and a matrix of their entries as ``floor(scale * entry)``.

    Not usable are null vectors and those with another width, with null or non-finite
    entries, or with an entry of ``limit`` or more once scaled.
    """
    right = np.asarray(column.value_lengths().fill_null(-1)) == width
    places = np.flatnonzero(right)
    values = column.take(pa.array(places)).flatten().cast(pa.float64())
    scaled = np.floor(values.to_numpy(zero_copy_only=False).reshape(len(places), width) * scale)
    usable = (np.abs(scaled) < limit).all(axis=1)  # also false for NaN
    return places[usable], scaled[usable].astype(np.int64)


def sum_over_tasks(
    vectors: DataFrame, column: str, cells: int, partial: Callable[[Iterator[pa.Array]], np.ndarray], kind: str
) -> np.ndarray:
    """Add up what ``partial`` returns for the vectors of each task: ``cells`` numbers of the SQL type ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = partial(batch.column(0) for batch in batches)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(found)], names=["cell", "value"])

    sums = vectors.select(column).mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(cells, np.int64 if kind == "long" else np.float64)
    for cell, value in sums.collect():
        total[cell] = value
    return total
