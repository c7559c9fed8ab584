"""Short codes for embeddings: each part of a vector becomes the number of its nearest codebook entry.

Entries of vectors are integers, and so are all distances, which makes codes equal on
every machine.  Dot products run as float64 matrix products all the same: integers are cut
into limbs so short that no product sum reaches 2 ** 53, and the exact sums of limbs are
put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import salted_self_join
from ..session import cut_lineage
from .vectors import integer_rows, sum_over_tasks, usual_width

#: Entries are counted in steps of 1 / SCALE.
SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def largest_entry(width: int) -> int:
    """Integer entries below this keep every distance between vectors of ``width`` within a long."""
    return 1 << ((62 - (width - 1).bit_length()) // 2 - 1)


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Cut integers into limbs of ``bits`` bits, lowest first; the last one carries the sign."""
    found = []
    while numbers.size and max(int(numbers.max()), -int(numbers.min())) >= 1 << bits:
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of integer matrices, exact as long as the results fit 64 bits."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    result = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            result += (left @ right).astype(np.int64) << (bits * (i + j))
    return result


def cut_into_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """Equal consecutive parts of each row, filled up with zeros where the width does not divide."""
    missing = -rows.shape[1] % parts
    return np.pad(rows, ((0, 0), (0, missing))).reshape(len(rows), parts, -1)


def nearest_entries(pieces: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and part the first nearest entry and its squared distance.

    ``pieces`` has the axes row, part, position; ``codebooks`` part, entry, position.
    """
    codes = np.zeros(pieces.shape[:2], np.int64)
    errors = np.zeros(pieces.shape[:2], np.int64)
    for part, entries in enumerate(codebooks):
        piece = np.ascontiguousarray(pieces[:, part])
        apart = (piece**2).sum(axis=1)[:, None] - 2 * exact_products(piece, entries.T) + (entries**2).sum(axis=1)
        codes[:, part] = apart.argmin(axis=1)
        errors[:, part] = apart.min(axis=1)
    return codes, errors


def first_codebooks(vectors: DataFrame, column: str, order: Column, width: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the first ``entries`` usable vectors in ``order``."""
    usable = F.arrow_udf(lambda c: pa.array(np.isin(np.arange(len(c)), integer_rows(c, width, SCALE, largest_entry(width))[0])), "boolean")
    first = vectors.where(usable(F.col(column))).orderBy(order, column).limit(entries).select(column).toArrow()
    rows = [integer_rows(chunk, width, SCALE, largest_entry(width))[1] for chunk in first.column(0).chunks]
    return cut_into_parts(np.vstack([np.zeros((0, width), np.int64), *rows]), parts).transpose(1, 0, 2)


def fit_codebooks(
    vectors: DataFrame, column: str, order: Column, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[np.ndarray, int]:
    """Codebooks with the axes part, entry, position, and the width of the vectors.

    They start as the first vectors in ``order`` (ties: the smaller vector).  In each round
    all vectors go to their nearest entries, and each entry moves to the mean of its own,
    rounded down.  With fewer vectors than ``entries`` there are as many entries as vectors.
    """
    width = usual_width(vectors, column)
    codebooks = first_codebooks(vectors, column, order, width, parts, entries) if width else np.zeros((parts, 0, 0), np.int64)
    _, size, length = codebooks.shape
    for _ in range(rounds if size else 0):

        def gather(columns: Iterator[pa.Array], codebooks: np.ndarray = codebooks) -> np.ndarray:
            sums = np.zeros((parts, length + 1, size), np.int64)  # the last position counts vectors
            for values in columns:
                pieces = cut_into_parts(integer_rows(values, width, SCALE, largest_entry(width))[1], parts)
                codes, _ = nearest_entries(pieces, codebooks)
                for part in range(parts):
                    member = (codes[:, part, None] == np.arange(size)).astype(np.int64)
                    sums[part, :length] += exact_products(pieces[:, part].T, member)
                    sums[part, length] += member.sum(axis=0)
            return sums.ravel()

        sums = sum_over_tasks(vectors, column, parts * (length + 1) * size, gather, "long").reshape(parts, length + 1, size)
        counts = sums[:, length, :, None]
        means = sums[:, :length].transpose(0, 2, 1) // np.maximum(counts, 1)
        codebooks = np.where(counts > 0, means, codebooks)
    return codebooks, width


def codebook_digest(codebooks: np.ndarray, width: int) -> str:
    """SHA-256 of the entries as decimal numbers, by part, entry and position."""
    length = codebooks.shape[2]
    numbers = (
        str(number)
        for part, entries in enumerate(codebooks.tolist())
        for entry in entries
        for number in entry[: max(0, width - part * length)]
    )
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, column: str, codebooks: np.ndarray, width: int) -> DataFrame:
    """Add ``code``, two hexadecimal digits for each part, and ``error``, the squared distance to what it stands for.

    Rows whose vector is null, has another width, holds null or non-finite entries or is too
    large for exact distances are dropped.  Columns of these names are replaced.
    """

    def encode(values: pa.Array) -> pa.Array:
        places, rows = integer_rows(values, width, SCALE, largest_entry(width))
        codes, errors = nearest_entries(cut_into_parts(rows, codebooks.shape[0]), codebooks)
        texts = np.full(len(values), None, object)
        texts[places] = [bytes(row).hex() for row in codes.astype(np.uint8)]
        sums = np.zeros(len(values), np.int64)
        sums[places] = errors.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(sums)], names=["code", "error"])

    if not codebooks.shape[1]:
        return vectors.limit(0).withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")})
    found = F.arrow_udf(encode, "struct<code:string,error:long>")(F.col(column))
    return (
        vectors.withColumn("__found", found)
        .where("__found.code is not null")
        .withColumns({"code": F.col("__found.code"), "error": F.col("__found.error")})
        .drop("__found")
    )


def encoded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all stored embeddings, their errors, and the summed error of each label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks, width = fit_codebooks(vectors, "embedding", F.col("vec_id"))
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = cut_lineage(
        encode_vectors(vectors, "embedding", codebooks, width).select("vec_id", "code", "error", key.alias("key"))
    )
    sums = coded.groupBy("key").agg(F.sum("error").alias("label_error"))
    return salted_self_join(coded, sums, "key", ["vec_id", "code"], ["key"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks, width)).alias("codebooks_sha256")
    )
