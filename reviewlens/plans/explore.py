"""Exploration jobs over the clean review table, each with its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explore, similarity
from ..operators.keyed import pick_per_key
from ..schemas import PRODUCT_COLUMNS
from ..session import work_dir
from . import base
from .cleaning import CLEAN_ROWS_SQL


def review_length_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Do happier customers write shorter reviews?  Mean length and count per star."""
    return explore.review_length_by_rating(base.clean(spark, root))


REVIEW_LENGTH_BY_RATING_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT rating, avg(rev_len) AS mean_rev_len, count(*) AS n_reviews FROM clean GROUP BY rating"
)


def normalized_review_length(spark: SparkSession, root: str) -> DataFrame:
    return explore.normalized_review_length(review_length_by_rating(spark, root))


NORMALIZED_REVIEW_LENGTH_SQL = (
    CLEAN_ROWS_SQL + "SELECT rating, avg(rev_len) / count(*) AS norm_len FROM clean GROUP BY rating"
)


def product_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return explore.product_rating_stats(base.clean(spark, root))


PRODUCT_RATING_STATS_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT asin, avg(rating) AS mean_rating, count(rating) AS n_ratings FROM clean GROUP BY asin"
)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.rating_distribution(base.clean(spark, root))


RATING_DISTRIBUTION_SQL = CLEAN_ROWS_SQL + "SELECT rating, count(*) AS n_reviews FROM clean GROUP BY rating"


def helpful_distribution(spark: SparkSession, root: str) -> DataFrame:
    return explore.helpful_distribution(base.clean(spark, root))


HELPFUL_DISTRIBUTION_SQL = CLEAN_ROWS_SQL + "SELECT help, count(*) AS n_reviews FROM clean GROUP BY help"


def popularity_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    stats = product_rating_stats(spark, root).select(F.col("n_ratings").cast("double").alias("x"))
    return explore.histogram(stats, "x", bins)


def mean_rating_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    stats = product_rating_stats(spark, root).select(F.col("mean_rating").alias("x"))
    return explore.histogram(stats, "x", bins)


def _histogram_sql(x_expr: str) -> str:
    return (
        CLEAN_ROWS_SQL
        + f""",
stats AS (SELECT asin, avg(rating) AS mean_rating, count(rating) AS n_ratings FROM clean GROUP BY asin),
xs AS (SELECT CAST({x_expr} AS DOUBLE) AS x FROM stats),
rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM xs),
edges AS (SELECT b::INTEGER AS bin, lo + b * ((hi - lo) / 30) AS lower, lo + (b + 1) * ((hi - lo) / 30) AS upper
          FROM rng, range(30) t(b)),
binned AS (
  SELECT (SELECT max(bin) FROM edges WHERE edges.lower <= xs.x) AS bin FROM xs
)
SELECT e.bin, e.lower, e.upper, count(b.bin)::BIGINT AS n_products
FROM edges e LEFT JOIN binned b ON e.bin = b.bin
GROUP BY e.bin, e.lower, e.upper
"""
    )


POPULARITY_HISTOGRAM_SQL = _histogram_sql("n_ratings")
MEAN_RATING_HISTOGRAM_SQL = _histogram_sql("mean_rating")


def rating_vs_popularity(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    return explore.rating_vs_popularity(product_rating_stats(spark, root), bins)


RATING_VS_POPULARITY_SQL = (
    CLEAN_ROWS_SQL
    + """,
stats AS (SELECT asin, avg(rating) AS y, CAST(count(rating) AS DOUBLE) AS x FROM clean GROUP BY asin),
rx AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM stats),
ry AS (SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo,
              CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi FROM stats),
ex AS (SELECT b::INTEGER AS bin, lo + b * ((hi - lo) / 30) AS lower FROM rx, range(30) t(b)),
ey AS (SELECT b::INTEGER AS bin, lo + b * ((hi - lo) / 30) AS lower FROM ry, range(30) t(b)),
r AS (SELECT CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS pearson_r FROM stats)
SELECT (SELECT max(bin) FROM ex WHERE ex.lower <= s.x) AS x_bin,
       (SELECT max(bin) FROM ey WHERE ey.lower <= s.y) AS y_bin,
       count(*) AS n_products, any_value(r.pearson_r) AS pearson_r
FROM stats s, r GROUP BY ALL
"""
)


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    return explore.reviewer_activity(base.clean(spark, root))


REVIEWER_ACTIVITY_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT reviewerID, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       avg(rating) AS mean_rating, avg(help) AS help_share,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time
FROM clean GROUP BY reviewerID"""
)


def monthly_review_trend(spark: SparkSession, root: str) -> DataFrame:
    return explore.monthly_review_trend(base.clean(spark, root))


MONTHLY_REVIEW_TREND_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT CAST(date_trunc('month', CAST(timezone('UTC', unixReviewTime) AS DATE)) AS DATE) AS month,
       count(*) AS n_reviews, avg(rating) AS mean_rating,
       avg(CASE WHEN rating IN (1, 2, 3) THEN 1.0 ELSE 0.0 END) AS good_share
FROM clean GROUP BY 1"""
)


def category_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return explore.category_rating_stats(base.clean(spark, root))


# Lists of lists of strings in JSON text, and nothing else, written in SQL for the tests.
_PATHS = """CASE WHEN json_valid(categories) AND json_type(categories) = 'ARRAY'
     AND len(list_filter(CAST(CAST(categories AS JSON) AS JSON[]), lambda p: json_type(p) <> 'ARRAY')) = 0
     AND len(list_filter(flatten(CAST(CAST(categories AS JSON) AS JSON[][])), lambda n: json_type(n) <> 'VARCHAR')) = 0
     THEN CAST(CAST(categories AS JSON) AS VARCHAR[][]) END"""

CATEGORY_RATING_STATS_SQL = (
    CLEAN_ROWS_SQL
    + f""",
names AS (SELECT asin, rating, list_distinct(flatten({_PATHS})) AS cats FROM clean),
flat AS (SELECT asin, rating, unnest(cats) AS category FROM names)
SELECT category, count(DISTINCT asin) AS n_products, count(*) AS n_reviews, avg(rating) AS mean_rating
FROM flat GROUP BY category"""
)


def product_category_paths(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every product's category paths, name by name.  Ratings per node of the category
    tree are written to ``target``."""
    stored = base.products(spark, root).select(*PRODUCT_COLUMNS).where(F.col("asin").isNotNull())
    paths = explore.category_paths(pick_per_key(stored, ["asin"], []))
    target = target or work_dir(spark, "category_tree_ratings")
    explore.category_tree_ratings(paths, base.clean(spark, root)).write.mode("overwrite").parquet(target)
    return paths


_PATH_ROWS_SQL = f"""
one AS (SELECT asin, categories FROM (
          SELECT *, row_number() OVER (PARTITION BY asin ORDER BY title NULLS FIRST, price NULLS FIRST,
                                       brand NULLS FIRST, categories NULLS FIRST) AS rn
          FROM products WHERE asin IS NOT NULL) WHERE rn = 1),
paths AS (SELECT asin, unnest(p) AS path, generate_subscripts(p, 1) - 1 AS path_no FROM (SELECT asin, {_PATHS} AS p FROM one)),
steps AS (SELECT asin, path_no, path, unnest(path) AS category, generate_subscripts(path, 1) - 1 AS level FROM paths),
nodes AS (SELECT asin, CAST(path_no AS INTEGER) AS path_no, CAST(level AS INTEGER) AS level, category,
                 path[1:level + 1] AS node FROM steps)
"""

PRODUCT_CATEGORY_PATHS_SQL = f"WITH {_PATH_ROWS_SQL} SELECT * FROM nodes"

CATEGORY_TREE_RATINGS_SQL = (
    CLEAN_ROWS_SQL
    + f""", {_PATH_ROWS_SQL}
SELECT node, count(DISTINCT n.asin) AS n_products, count(c.asin) AS n_reviews, avg(rating) AS mean_rating
FROM (SELECT DISTINCT node, asin FROM nodes) n LEFT JOIN clean c ON c.asin = n.asin GROUP BY node"""
)


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return explore.orphan_reviews(base.reviews(spark, root), base.products(spark, root))


ORPHAN_REVIEWS_SQL = """
SELECT asin, count(*) AS n_rows, count(DISTINCT reviewerID) AS n_reviewers, max(unixReviewTime) AS last_time
FROM reviews r
WHERE asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
GROUP BY asin
"""


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return explore.key_conflicts(base.reviews(spark, root))


KEY_CONFLICTS_SQL = """
WITH versions AS (
  SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime,
         count(*) AS n
  FROM reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
  GROUP BY ALL
)
SELECT asin, reviewerID, sum(n)::BIGINT AS n_rows, count(*) AS n_versions,
       min(unixReviewTime) AS first_time, max(unixReviewTime) AS last_time,
       coalesce(min(overall) <> max(overall), false) AS ratings_differ
FROM versions GROUP BY asin, reviewerID HAVING sum(n) > 1
"""


def rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    return explore.rating_matrix(base.clean(spark, root))


RATING_MATRIX_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT reviewerID, asin, avg(rating) AS rating FROM clean WHERE NOT isnan(rating) GROUP BY reviewerID, asin"
)



HOT_PRODUCT = "B004TQ7ZKM"


def product_ratings(spark: SparkSession, root: str, item: str = HOT_PRODUCT) -> DataFrame:
    """One product's rating from each reviewer who rated it."""
    return similarity.product_ratings(explore.rating_matrix(base.clean(spark, root)), item)


PRODUCT_RATINGS_SQL = (
    CLEAN_ROWS_SQL
    + f"SELECT reviewerID, avg(rating) AS rating FROM clean WHERE asin = '{HOT_PRODUCT}' GROUP BY reviewerID"
)


def similar_products(spark: SparkSession, root: str, item: str = HOT_PRODUCT) -> DataFrame:
    """Products whose ratings correlate with ``item``'s over shared reviewers."""
    return similarity.similar_products(explore.rating_matrix(base.clean(spark, root)), item)


SIMILAR_PRODUCTS_SQL = (
    CLEAN_ROWS_SQL
    + f""",
m AS (SELECT reviewerID, asin, avg(rating) AS rating FROM clean GROUP BY reviewerID, asin),
a AS (SELECT reviewerID, rating AS x FROM m WHERE asin = '{HOT_PRODUCT}'),
s AS (SELECT m.asin, count(*) AS n, sum(x) AS sx, sum(m.rating) AS sy, sum(x * x) AS sxx,
             sum(m.rating * m.rating) AS syy, sum(x * m.rating) AS sxy
      FROM m JOIN a USING (reviewerID) GROUP BY m.asin)
SELECT asin, (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) AS correlation, n AS n_common
FROM s WHERE n * sxx - sx * sx > 1e-9 * n * sxx AND n * syy - sy * sy > 1e-9 * n * syy"""
)


def co_rating_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products rated by the same reviewers, with the shared count."""
    return similarity.co_rating_pairs(explore.rating_matrix(base.clean(spark, root)))


CO_RATING_PAIRS_SQL = (
    CLEAN_ROWS_SQL
    + """,
m AS (SELECT DISTINCT reviewerID, asin FROM clean)
SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS n_common
FROM m a JOIN m b ON a.reviewerID = b.reviewerID AND a.asin < b.asin GROUP BY 1, 2"""
)


def product_neighbors(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    """Each product's ``k`` most similar products by mean squared rating difference."""
    return similarity.product_neighbors(explore.rating_matrix(base.clean(spark, root)), k)


PRODUCT_NEIGHBORS_SQL = (
    CLEAN_ROWS_SQL
    + """,
m AS (SELECT reviewerID, asin, avg(rating) AS rating FROM clean GROUP BY reviewerID, asin),
p AS (SELECT a.asin AS asin, b.asin AS neighbor, 1.0 / (1.0 + avg((a.rating - b.rating) ^ 2)) AS sim,
             count(*) AS n_common
      FROM m a JOIN m b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin GROUP BY 1, 2)
SELECT asin, rank, neighbor, sim, n_common FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY round(sim, 12) DESC, neighbor) AS INTEGER) AS rank
  FROM p) WHERE rank <= 40"""
)


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reviewers per product (HyperLogLog++)."""
    return explore.approx_distinct_reviewers(base.reviews(spark, root))


def approx_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate review-length quantiles per star rating."""
    return explore.approx_length_quantiles(base.clean(spark, root))
