"""Cleaning: from the joined review table to the clean analysis table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import helpful_flag, is_missing, review_length
from ..schemas import CLEAN_COLUMNS
from .encoding import dense_codes


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str] = ("price", "brand")) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(keys))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove rows holding a null, or a NaN in a floating-point column; empty strings stay."""
    cond = F.lit(False)
    for name, dtype in df.dtypes:
        cond = cond | is_missing(name, dtype)
    return df.where(~cond)


def clean_reviews(keyed: DataFrame, with_codes: bool = True) -> DataFrame:
    """Build the clean review table from joined review rows.

    1. start from one row per (asin, reviewerID), as ``keyed_reviews`` gives them;
    2. drop the sparse ``price`` and ``brand`` columns *before* the null filter,
       so their nulls cost no rows;
    3. drop rows with any null or NaN (empty text stays);
    4. rename ``overall`` to ``rating``; add ``help`` and ``rev_len``;
    5. number reviewers and products densely in code-point order.

    With ``with_codes=False`` step 5 is skipped (the rows are the same), which
    spares the two global rankings for jobs that do not use the codes.
    """
    pruned = drop_columns(keyed, ("price", "brand"))
    complete = drop_incomplete_rows(pruned)
    renamed = rename_columns(complete, {"overall": "rating"})
    derived = renamed.withColumn("help", helpful_flag("helpful")).withColumn(
        "rev_len", review_length("reviewText")
    )
    derived = derived.drop("helpful")
    if not with_codes:
        return derived.select(*[c for c in CLEAN_COLUMNS if not c.endswith("_code")])
    coded = dense_codes(derived, ["reviewerID", "asin"])
    return coded.select(*CLEAN_COLUMNS)
