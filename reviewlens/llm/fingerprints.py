"""Document fingerprints: MinHash signatures that say how alike two texts are.

Many universal hashes permute the five-word shingles of a text; the least value
under each is kept, and the part of values that two texts share estimates the
Jaccard similarity of their shingles.  To search a corpus, signatures are cut into
bands that are joined as keys, and what meets in a band is verified on the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import shingle_hashes, signatures, slices

PERMUTATIONS = 128
#: Values in a band.  With 32 bands a pair at 0.8 is missed once in ten million times.
BAND = 4
THRESHOLD = 0.8


def packed_signatures(texts: pa.Array) -> pa.Array:
    """Each signature with 16 bits a value.  A text without words has zeros."""
    return pa.array((s.astype(">u2").tobytes() for s in signatures(texts, PERMUTATIONS)), pa.binary())


def equal_parts(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array(
        (None if x is None or y is None else (np.frombuffer(x, "u2") == np.frombuffer(y, "u2")).mean() for x, y in pairs),
        pa.float64(),
    )


def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """The true similarity of the shingles of two texts; two texts without words are equal."""

    def sets(texts: pa.Array):
        for data, offsets in slices(texts):
            hashes, bounds = shingle_hashes(data, offsets)
            yield from (np.unique(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True))

    def of(x: np.ndarray, y: np.ndarray) -> float:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common / (len(x) + len(y) - common) if len(x) + len(y) else 1.0

    return pa.array((of(x, y) for x, y in zip(sets(a), sets(b), strict=True)), pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of each text as a binary value; a null text is an empty one."""
    return F.arrow_udf(packed_signatures, "binary")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1."""
    return F.arrow_udf(equal_parts, "double")(a, b)


def find_similar(queries: DataFrame, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``query_id``, ``doc_id`` and ``similarity`` of the documents that are like a query.

    Both tables have ``doc_id`` and ``text``.  Equal texts are compared once; a document is
    not a match of itself.  Texts without words match nothing.
    """
    key = F.md5(F.coalesce("text", F.lit("")))

    def texts(rows: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        keyed = rows.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "text", key.alias(f"{side}_key"))
        marked = keyed.dropDuplicates([f"{side}_key"]).select(
            f"{side}_key", F.col("text").alias(f"{side}_text"), fingerprint("text").alias("signature")
        )
        bands = F.transform(
            F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND - 1)),
            lambda b: F.substring("signature", b * (2 * BAND) + 1, F.lit(2 * BAND)),
        )
        return keyed, marked.select(f"{side}_key", f"{side}_text", F.posexplode(bands).alias("number", "band"))

    asked, left = texts(queries, "query")
    stored, right = texts(docs, "doc")
    pairs = (
        left.drop("query_text").join(right.drop("doc_text"), ["number", "band"]).select("query_key", "doc_key").distinct()
    )
    text_of = lambda rows, side: rows.select(f"{side}_key", F.col("text").alias(f"{side}_text")).dropDuplicates(
        [f"{side}_key"]
    )
    verified = (
        pairs.join(text_of(asked, "query"), "query_key")
        .join(text_of(stored, "doc"), "doc_key")
        .select("query_key", "doc_key", F.arrow_udf(jaccard, "double")("query_text", "doc_text").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    return (
        verified.join(asked.select(F.col("doc_id").alias("query_id"), "query_key"), "query_key")
        .join(stored.select("doc_id", "doc_key"), "doc_key")
        .where(~F.col("query_id").eqNullSafe(F.col("doc_id")))
        .select("query_id", "doc_id", "similarity")
    )
