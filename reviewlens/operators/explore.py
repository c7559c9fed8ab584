"""Exploration tables: the numbers behind the review charts.

All are grouped aggregations with map-side partial aggregation, so a product
or reviewer holding a large share of the rows is pre-aggregated on every
executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import name_paths, rating_class, utc_date


def rating_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n_reviews"))


def helpful_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("help").agg(F.count(F.lit(1)).alias("n_reviews"))


def product_rating_stats(clean: DataFrame) -> DataFrame:
    """Mean rating and rating count per product, in one aggregation."""
    return clean.groupBy("asin").agg(
        F.avg("rating").alias("mean_rating"), F.count("rating").alias("n_ratings")
    )


def review_length_by_rating(clean: DataFrame) -> DataFrame:
    """Do happier customers write shorter reviews?  Mean length and count per star."""
    return clean.groupBy("rating").agg(
        F.avg("rev_len").alias("mean_rev_len"), F.count(F.lit(1)).alias("n_reviews")
    )


def normalized_review_length(by_rating: DataFrame) -> DataFrame:
    return by_rating.select("rating", F.try_divide(F.col("mean_rev_len"), F.col("n_reviews")).alias("norm_len"))


def _bin_expr(x, lo, hi, bins: int):
    """0-based equal-width bin of ``x`` between ``lo`` and ``hi``: values on an inner
    edge go up, the maximum goes in the last bin.  A first guess from the scaled
    value is corrected by one step against the exact edges ``lo + b * width``."""
    width = (hi - lo) / F.lit(float(bins))
    guess = F.least(F.floor((x - lo) / (hi - lo) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    lower = lo + guess.cast("double") * width
    upper = lo + (guess + 1).cast("double") * width
    fixed = (
        F.when((x < lower) & (guess > 0), guess - 1)
        .when((x >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return fixed


def _range(stats: DataFrame, col: str) -> tuple[float, float]:
    """Histogram range of ``col``: its min and max, widened by 0.5 when they are equal."""
    row = stats.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return _widened(row["lo"], row["hi"])


def _widened(lo, hi) -> tuple[float, float]:
    if lo is None:
        return 0.0, 1.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi


def histogram(stats: DataFrame, col: str, bins: int = 30, count_name: str = "n_products") -> DataFrame:
    """Equal-width histogram of ``col`` with every bin present (empty ones count 0)."""
    lo, hi = _range(stats, col)
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    counted = (
        stats.where(F.col(col).isNotNull())
        .select(_bin_expr(F.col(col).cast("double"), lo_c, hi_c, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    spark = stats.sparkSession
    width = (hi - lo) / bins
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1).cast("double") * F.lit(width)).alias("upper"),
    )
    return (
        edges.join(counted, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )


def rating_vs_popularity(stats: DataFrame, bins: int = 30) -> DataFrame:
    """Joint counts of products per (n_ratings bin, mean_rating bin) with the overall
    Pearson correlation of the two (null when either is constant)."""
    x = F.col("n_ratings").cast("double")
    y = F.col("mean_rating").cast("double")
    # Ranges of both axes and the correlation in one pass.
    m = stats.agg(
        F.min(x).alias("xlo"), F.max(x).alias("xhi"), F.min(y).alias("ylo"), F.max(y).alias("yhi"),
        pearson(x, y).alias("r"),
    ).first()
    xlo, xhi = _widened(m["xlo"], m["xhi"])
    ylo, yhi = _widened(m["ylo"], m["yhi"])
    r = m["r"]
    grid = (
        stats.select(
            _bin_expr(x, F.lit(xlo), F.lit(xhi), bins).alias("x_bin"),
            _bin_expr(y, F.lit(ylo), F.lit(yhi), bins).alias("y_bin"),
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )
    return grid.withColumn("pearson_r", F.lit(r).cast("double"))


def pearson(x, y):
    """Pearson correlation as an aggregate expression; null (never an error) when either
    side is constant.  Uses Spark's numerically stable co-moment aggregates."""
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(denom > 0, F.covar_pop(x, y) / denom)


def reviewer_activity(clean: DataFrame) -> DataFrame:
    return clean.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("asin").alias("n_products"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.col("help").cast("double")).alias("help_share"),
        F.min("unixReviewTime").alias("first_time"),
        F.max("unixReviewTime").alias("last_time"),
    )


def monthly_review_trend(clean: DataFrame) -> DataFrame:
    month = F.trunc(utc_date("unixReviewTime"), "month").alias("month")
    good = (rating_class("rating") == F.lit("Good")).cast("double")
    return (
        clean.where(F.col("unixReviewTime").isNotNull())
        .groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("rating").alias("mean_rating"),
            F.avg(good).alias("good_share"),
        )
    )


def category_names(categories_col: str = "categories"):
    """The set of category names in any path of a JSON list of lists, each once."""
    return F.array_distinct(F.flatten(name_paths(categories_col)))


def category_paths(products: DataFrame) -> DataFrame:
    """One row per product, category path and position in the path.

    ``node`` holds the names from the top of the tree down to this one, so equal names
    under different parents stay apart."""
    paths = products.select("asin", F.posexplode(name_paths("categories")).alias("path_no", "path"))
    return paths.select("asin", "path_no", "path", F.posexplode("path").alias("level", "category")).select(
        "asin", "path_no", "level", "category", F.slice("path", F.lit(1), F.col("level") + 1).alias("node")
    )


def category_tree_ratings(paths: DataFrame, clean: DataFrame) -> DataFrame:
    """Ratings rolled up the category tree: one row per node of ``paths``, each review once
    per node.  ``n_products`` counts products with the node, reviewed or not.

    Reviews are first reduced to one row per product, so a product with many reviews
    weighs no more than another when it meets its nodes."""
    rated = clean.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    return (
        paths.select("node", "asin")
        .distinct()
        .join(rated, "asin", "left")
        .groupBy("node")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
            (F.sum("total") / F.sum("n")).alias("mean_rating"),
        )
    )


def category_rating_stats(clean: DataFrame) -> DataFrame:
    exploded = clean.select("asin", "rating", F.explode(category_names()).alias("category"))
    return exploded.groupBy("category").agg(
        F.count_distinct("asin").alias("n_products"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("mean_rating"),
    )


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed products with no metadata row, with what the inner join loses."""
    known = products.select("asin").where(F.col("asin").isNotNull())
    return (
        reviews.where(F.col("asin").isNotNull())
        .join(known, "asin", "left_anti")
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("reviewerID").alias("n_reviewers"),
            F.max("unixReviewTime").alias("last_time"),
        )
    )


def key_conflicts(reviews: DataFrame) -> DataFrame:
    """Keys with more than one row: how many rows, how many distinct versions, the time
    span and whether the stars differ.  Versions are counted by grouping on every
    column (grouping treats null as null and NaN as NaN), so even a key holding a
    large share of the rows is counted without gathering its rows in one place."""
    cols = reviews.columns
    keyed = reviews.where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
    versions = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("asin", "reviewerID")
        .agg(
            F.sum("__n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("unixReviewTime").alias("first_time"),
            F.max("unixReviewTime").alias("last_time"),
            F.min("overall").alias("__lo"),
            F.max("overall").alias("__hi"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "asin",
            "reviewerID",
            F.col("n_rows").cast("bigint"),
            F.col("n_versions").cast("bigint"),
            "first_time",
            "last_time",
            F.coalesce(F.col("__lo") != F.col("__hi"), F.lit(False)).alias("ratings_differ"),
        )
    )


def rating_matrix(
    ratings: DataFrame, user: str = "reviewerID", item: str = "asin", rating: str = "rating", items=None
) -> DataFrame:
    """Long-form user x item matrix; repeated ratings of a pair are averaged.

    With ``items`` (a given list of item ids) the matrix is pivoted to one column
    per listed item, null where unrated; the list bounds the width."""
    rated = ratings.where(F.col(rating).isNotNull() & ~F.isnan(rating))
    if items is not None:
        return rated.where(F.col(item).isin(list(items))).groupBy(user).pivot(item, list(items)).avg(rating)
    return rated.groupBy(user, item).agg(F.avg(rating).alias(rating))


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reviewers per product with HyperLogLog++ sketches: a fixed
    few kilobytes per product, merged map-side, so a hot product costs no more
    than any other.  Relative standard deviation ``rsd``; small counts are exact."""
    return (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.approx_count_distinct("reviewerID", rsd=rsd).cast("bigint").alias("n_reviewers_est"))
    )


def approx_length_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of review length per rating from mergeable
    quantile summaries (rank error at most 1 / ``accuracy``); counts are exact."""
    q = F.percentile_approx("rev_len", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("__q")).select(
        "rating",
        "n_reviews",
        F.col("__q")[0].cast("int").alias("q50"),
        F.col("__q")[1].cast("int").alias("q90"),
        F.col("__q")[2].cast("int").alias("q99"),
    )
