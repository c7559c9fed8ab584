"""Joins: review enrichment and skew-safe pairing of ratings that share a key.

Review data is heavily skewed: one product can hold a large share of all
reviews and one reviewer many of them.  A plain self-join on such a key sends
all of the key's pairs to one task.  ``salted_self_join`` finds the hot keys
with one aggregation, splits each hot key's anchor rows over several salt
buckets and replicates the (bounded) partner rows per bucket, so the pair
generation for a hot key is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import JOINED_COLUMNS, PRODUCT_COLUMNS, REVIEW_COLUMNS, REVIEW_KEY
from ..session import cut_lineage
from .keyed import latest_per_key, pick_per_key


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join of reviews and products on ``asin``.

    Reviews without a product row are lost, a product stored k times multiplies
    its reviews k times and repeated reviews stay repeated.  Spark broadcasts the
    product side only when its measured size is under the broadcast threshold;
    otherwise it shuffles both sides and adaptive execution splits hot products.
    """
    p = products.select("asin", "title", "price", "brand", "categories").where(F.col("asin").isNotNull())
    r = reviews.where(F.col("asin").isNotNull())
    return r.join(p, "asin", "inner").select(*JOINED_COLUMNS)


def keyed_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``enrich_reviews`` reduced to one row per (asin, reviewerID): the latest review, ties
    going to the row smallest in the other columns, those of the product last.

    All of a key's rows share their product, so both sides are reduced before they meet,
    and product texts are not moved with reviews that would be dropped."""
    one_product = pick_per_key(products.select(*PRODUCT_COLUMNS).where(F.col("asin").isNotNull()), ["asin"], [])
    return enrich_reviews(latest_per_key(reviews.select(*REVIEW_COLUMNS), REVIEW_KEY), one_product)


def hot_keys(anchors: DataFrame, partners: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows on either side, with the number of
    buckets each side is cut into.  One aggregation over the key column of both
    sides; at most ``rows / rows_per_task`` keys qualify."""
    one, zero = F.lit(1), F.lit(0)
    sides = anchors.select(key, one.alias("__a"), zero.alias("__p")).unionByName(
        partners.select(key, zero.alias("__a"), one.alias("__p"))
    )
    r = F.lit(rows_per_task)
    counts = sides.groupBy(key).agg(F.sum("__a").alias("__a"), F.sum("__p").alias("__p"))
    return counts.where((F.col("__a") > r) | (F.col("__p") > r)).select(
        key,
        F.ceil(F.col("__a") / r).cast("int").alias("__ba"),
        F.ceil(F.col("__p") / r).cast("int").alias("__bp"),
    )


def salted_self_join(
    anchors: DataFrame,
    partners: DataFrame,
    key: str,
    anchor_salt_cols: Sequence[str],
    partner_salt_cols: Sequence[str],
    rows_per_task: int = 20000,
    max_hot_keys: int = 100000,
) -> DataFrame:
    """Equi-join ``anchors`` with ``partners`` on ``key`` with hot keys split on a grid.

    A hot key's anchor rows are cut into ``ba`` buckets and its partner rows into
    ``bp`` buckets by hashing their own columns; every anchor bucket meets every
    partner bucket in its own task, so no task sees more than about
    ``rows_per_task`` rows of either side for that key.  Ordinary keys use bucket
    (0, 0) and join as usual.  The result is exactly the unsalted join.
    """
    threshold = rows_per_task
    while True:
        hot = cut_lineage(hot_keys(anchors, partners, key, threshold))
        n_hot = hot.count()
        if n_hot <= max_hot_keys:
            break
        # Too many hot keys to broadcast: raise the bucket size until the list is bounded.
        threshold = threshold * math.ceil(n_hot / max_hot_keys + 1)
    hot = F.broadcast(hot)

    def bucket(cols, n):
        return F.when(n.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*cols), n).cast("int"))

    def spread(n):
        return F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1))

    ba, bp = F.col("__ba"), F.col("__bp")
    a = (
        anchors.join(hot, key, "left")
        .withColumn("__i", bucket(anchor_salt_cols, ba))
        .withColumn("__j", spread(bp))
        .drop("__ba", "__bp")
    )
    p = (
        partners.join(hot, key, "left")
        .withColumn("__j", bucket(partner_salt_cols, bp))
        .withColumn("__i", spread(ba))
        .drop("__ba", "__bp")
    )
    return a.join(p, [key, "__i", "__j"], "inner").drop("__i", "__j")
