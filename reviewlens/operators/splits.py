"""Repeatable data splits that do not depend on row order or partitioning.

Every row gets a hash of the seed and its key, ``h = md5_prefix(seed|asin|reviewerID)``.
* ``random_split`` thresholds ``h / 2^32`` (approximate sizes, no shuffle);
* ``train_test_split`` ranks rows by ``(h, keys)`` and cuts at an exact count;
* ``kfold`` numbers the training rows in the same order modulo ``k``.
The rank is a distributed global index, never a single-partition window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import TWO_TO_32, md5_prefix
from .encoding import global_index_and_count


def key_hash(seed, keys: Sequence[str]):
    """``md5_prefix(seed|k1|k2...)``: an integer in [0, 2^32)."""
    return md5_prefix(F.concat_ws("|", F.lit(str(seed)), *[F.col(k) for k in keys]))


def random_split(
    df: DataFrame,
    keys: Sequence[str] = ("asin", "reviewerID"),
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 1,
) -> DataFrame:
    """Add ``split`` = train when ``h / 2^32 < weights[0] / sum(weights)``, else test."""
    cut = float(weights[0]) / float(sum(weights))
    h = key_hash(seed, keys) / F.lit(TWO_TO_32)
    return df.withColumn("split", F.when(h < F.lit(cut), F.lit("train")).otherwise(F.lit("test")))


def ranked(df: DataFrame, keys: Sequence[str], seed) -> tuple[DataFrame, int]:
    """Add ``__rank``: the 0-based position of each row ordered by (hash, keys); also
    return the row count."""
    hashed = df.withColumn("__h", key_hash(seed, keys))
    out, n = global_index_and_count(hashed, [F.col("__h").asc()] + [F.col(k).asc() for k in keys], "__rank")
    return out.drop("__h"), n


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] = ("asin", "reviewerID"),
    test_size: float = 0.25,
    seed: int = 0,
    k: int | None = None,
) -> DataFrame:
    """Add ``split``: the first ``ceil(n * test_size)`` rows in (hash, keys) order are
    test, the rest train.  With ``k`` also add ``fold``: the training rows' position
    in the same order modulo ``k`` (null for test rows)."""
    keys = list(keys)
    out, n = ranked(df, keys, seed)
    n_test = math.ceil(n * test_size)
    out = out.withColumn("split", F.when(F.col("__rank") < n_test, F.lit("test")).otherwise(F.lit("train")))
    if k is not None:
        out = out.withColumn(
            "fold", F.when(F.col("split") == "train", F.pmod(F.col("__rank") - F.lit(n_test), F.lit(k)).cast("int"))
        )
    return out.drop("__rank")


def kfold(df: DataFrame, keys: Sequence[str] = ("asin", "reviewerID"), k: int = 3, seed: int = 0) -> DataFrame:
    """Add ``fold`` in 0..k-1: rows in (hash, keys) order numbered modulo ``k``."""
    out, _ = ranked(df, list(keys), seed)
    return out.withColumn("fold", F.pmod(F.col("__rank"), F.lit(k)).cast("int")).drop("__rank")
