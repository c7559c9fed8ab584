"""Shared inputs of the jobs: the stored tables and the derived review tables.

Every job takes ``root``, the folder holding the stored tables as
``<root>/<name>.parquet``, and builds its inputs lazily from them so Catalyst
can prune columns and push filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_reviews
from ..operators.joins import enrich_reviews, keyed_reviews
from ..sources.tables import load


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "reviews")


def products(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "products")


def joined(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with their product's title, price, brand and categories."""
    return enrich_reviews(reviews(spark, root), products(spark, root))


def keyed(spark: SparkSession, root: str) -> DataFrame:
    """The joined table with one row per (asin, reviewerID)."""
    return keyed_reviews(reviews(spark, root), products(spark, root))


def clean(spark: SparkSession, root: str, with_codes: bool = False) -> DataFrame:
    """The clean review table; codes only when asked for (the rows are the same)."""
    return clean_reviews(keyed(spark, root), with_codes=with_codes)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating triples of the clean table: user = reviewerID, item = asin."""
    return clean(spark, root).select(
        F.col("reviewerID").alias("user"), F.col("asin").alias("item"), "rating"
    )


def stop_words(spark: SparkSession, root: str, limit: int = 100000) -> list[str]:
    """The stop-word list.  It is a fixed-size dictionary; the size is checked before it
    is brought to the driver and inlined into the token filter."""
    words = load(spark, root, "stop_words").select("word").where(F.col("word").isNotNull())
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"stop-word list exceeds {limit} words")
    return [r["word"] for r in rows]
