"""Jobs that build and inspect the joined and clean review tables.

Each job has a reference SQL text beside it, written for an embedded SQL
engine with the stored tables registered as views under their own names; the
tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling
from ..session import work_dir
from . import base

# The joined table: every review paired with every product row of its asin.
JOINED_ROWS_SQL = """
joined AS (
  SELECT r.reviewerID, r.asin, r.reviewerName, r.helpful, r.reviewText, r.overall,
         r.summary, r.unixReviewTime, r.reviewTime, p.title, p.price, p.brand, p.categories
  FROM reviews r JOIN products p ON r.asin = p.asin
)"""

# The clean table without codes: latest row per key, sparse columns dropped,
# incomplete rows dropped, derived columns added.
CLEAN_ROWS_SQL = (
    "WITH"
    + JOINED_ROWS_SQL
    + """,
keyed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY asin, reviewerID
      ORDER BY unixReviewTime DESC NULLS LAST, reviewerName ASC NULLS FIRST,
               helpful ASC NULLS FIRST, reviewText ASC NULLS FIRST, overall ASC NULLS FIRST,
               summary ASC NULLS FIRST, unixReviewTime ASC NULLS FIRST, reviewTime ASC NULLS FIRST,
               title ASC NULLS FIRST, price ASC NULLS FIRST, brand ASC NULLS FIRST,
               categories ASC NULLS FIRST) AS rn
    FROM joined WHERE asin IS NOT NULL AND reviewerID IS NOT NULL) WHERE rn = 1
),
clean AS (
  SELECT asin, categories, reviewText, reviewTime, reviewerID, reviewerName, summary, title,
         unixReviewTime, overall AS rating,
         CASE WHEN regexp_replace(helpful, '[\\s\\x0b]', '', 'g') = '[0,0]' THEN 0 ELSE 1 END AS help,
         CAST(length(reviewText) AS INTEGER) AS rev_len
  FROM keyed
  WHERE categories IS NOT NULL AND reviewText IS NOT NULL AND reviewTime IS NOT NULL
    AND reviewerName IS NOT NULL AND summary IS NOT NULL AND title IS NOT NULL
    AND unixReviewTime IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
    AND helpful IS NOT NULL
)
"""
)

ENRICH_REVIEWS_SQL = "WITH" + JOINED_ROWS_SQL + "\nSELECT * FROM joined"

# The clean table with reviewer and product codes in code-point order.
CODED_ROWS_SQL = (
    CLEAN_ROWS_SQL
    + """,
coded AS (
  SELECT asin, categories, reviewText, reviewTime, reviewerID, reviewerName, summary, title,
         unixReviewTime, rating, help, rev_len,
         CAST(dense_rank() OVER (ORDER BY reviewerID) - 1 AS INTEGER) AS reviewerID_code,
         CAST(dense_rank() OVER (ORDER BY asin) - 1 AS INTEGER) AS asin_code
  FROM clean
)
"""
)

CLEAN_REVIEWS_SQL = CODED_ROWS_SQL + "SELECT * FROM coded"


def enrich_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with product title, price, brand and categories (inner join on asin)."""
    return base.joined(spark, root)


def clean_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the clean review table with codes, write it as Parquet and return the
    written table.  ``target`` defaults to a new folder under the checkpoint folder."""
    target = target or work_dir(spark, "clean_reviews")
    base.clean(spark, root, with_codes=True).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def column_info(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_info(base.joined(spark, root))


COLUMN_INFO_SQL = (
    "WITH"
    + JOINED_ROWS_SQL
    + """
SELECT * FROM (VALUES
 (0, 'reviewerID', 'string'), (1, 'asin', 'string'), (2, 'reviewerName', 'string'),
 (3, 'helpful', 'string'), (4, 'reviewText', 'string'), (5, 'overall', 'double'),
 (6, 'summary', 'string'), (7, 'unixReviewTime', 'timestamp'), (8, 'reviewTime', 'string'),
 (9, 'title', 'string'), (10, 'price', 'double'), (11, 'brand', 'string'), (12, 'categories', 'string'))
 AS t(position, "column", data_type)
JOIN (
  SELECT unnest(['reviewerID','asin','reviewerName','helpful','reviewText','overall','summary',
                 'unixReviewTime','reviewTime','title','price','brand','categories']) AS "column",
         unnest([count(reviewerID), count(asin), count(reviewerName), count(helpful), count(reviewText),
                 count(overall), count(summary), count(unixReviewTime), count(reviewTime), count(title),
                 count(price), count(brand), count(categories)]) AS non_null,
         count(*) AS rows
  FROM joined) c USING ("column")
"""
)


def missing_percent(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_percent(base.joined(spark, root))


MISSING_PERCENT_SQL = (
    "WITH"
    + JOINED_ROWS_SQL
    + """
SELECT unnest(['reviewerID','asin','reviewerName','helpful','reviewText','overall','summary',
               'unixReviewTime','reviewTime','title','price','brand','categories']) AS "column",
       unnest([avg((reviewerID IS NULL)::INT), avg((asin IS NULL)::INT), avg((reviewerName IS NULL)::INT),
               avg((helpful IS NULL)::INT), avg((reviewText IS NULL)::INT),
               avg((overall IS NULL OR isnan(overall))::INT), avg((summary IS NULL)::INT),
               avg((unixReviewTime IS NULL)::INT), avg((reviewTime IS NULL)::INT), avg((title IS NULL)::INT),
               avg((price IS NULL OR isnan(price))::INT), avg((brand IS NULL)::INT),
               avg((categories IS NULL)::INT)]) * 100.0 AS missing_pct
FROM joined
"""
)


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_counts(base.joined(spark, root))


DISTINCT_COUNTS_SQL = (
    "WITH"
    + JOINED_ROWS_SQL
    + """
SELECT unnest(['reviewerID','asin','reviewerName','helpful','reviewText','overall','summary',
               'unixReviewTime','reviewTime','title','price','brand','categories']) AS "column",
       unnest([count(DISTINCT reviewerID), count(DISTINCT asin), count(DISTINCT reviewerName),
               count(DISTINCT helpful), count(DISTINCT reviewText),
               count(DISTINCT CASE WHEN NOT isnan(overall) THEN overall END), count(DISTINCT summary),
               count(DISTINCT unixReviewTime), count(DISTINCT reviewTime), count(DISTINCT title),
               count(DISTINCT CASE WHEN NOT isnan(price) THEN price END), count(DISTINCT brand),
               count(DISTINCT categories)])::BIGINT AS n_distinct
FROM joined
"""
)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_columns(base.clean(spark, root), ["rating", "help", "rev_len"])


DESCRIBE_COLUMNS_SQL = (
    CLEAN_ROWS_SQL
    + """
SELECT unnest(['rating', 'help', 'rev_len']) AS "column",
       unnest([count(rating), count(help), count(rev_len)]) AS count,
       unnest([avg(rating), avg(help), avg(rev_len)]) AS mean,
       unnest([stddev_samp(rating), stddev_samp(help), stddev_samp(rev_len)]) AS stddev,
       unnest([min(rating), min(help)::DOUBLE, min(rev_len)::DOUBLE]) AS min,
       unnest([max(rating), max(help)::DOUBLE, max(rev_len)::DOUBLE]) AS max
FROM clean
"""
)


def describe_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.describe_quartiles(base.clean(spark, root), ["rating", "help", "rev_len"])


DESCRIBE_QUARTILES_SQL = (
    CLEAN_ROWS_SQL
    + """
SELECT unnest(['rating', 'help', 'rev_len']) AS "column",
       unnest([count(rating), count(help), count(rev_len)]) AS count,
       unnest([avg(rating), avg(help), avg(rev_len)]) AS mean,
       unnest([stddev_samp(rating), stddev_samp(help), stddev_samp(rev_len)]) AS stddev,
       unnest([min(rating), min(help)::DOUBLE, min(rev_len)::DOUBLE]) AS min,
       unnest([quantile_cont(rating, 0.25), quantile_cont(help, 0.25), quantile_cont(rev_len, 0.25)]) AS q25,
       unnest([quantile_cont(rating, 0.5), quantile_cont(help, 0.5), quantile_cont(rev_len, 0.5)]) AS q50,
       unnest([quantile_cont(rating, 0.75), quantile_cont(help, 0.75), quantile_cont(rev_len, 0.75)]) AS q75,
       unnest([max(rating), max(help)::DOUBLE, max(rev_len)::DOUBLE]) AS max
FROM clean
"""
)


def distinct_ratings(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_values(base.clean(spark, root), "rating")


DISTINCT_RATINGS_SQL = CLEAN_ROWS_SQL + "SELECT DISTINCT rating FROM clean"


def preview_reviews(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean reviews by (asin, reviewerID) with all clean columns."""
    clean = base.clean(spark, root, with_codes=True)
    top = profiling.preview(clean, ["asin", "reviewerID"], n)
    return top.select(
        "rank", "asin", "reviewerID", "rating", "reviewText", "summary", "title", "categories",
        "reviewTime", "reviewerName", "unixReviewTime", "help", "rev_len", "reviewerID_code", "asin_code",
    )


PREVIEW_REVIEWS_SQL = (
    CODED_ROWS_SQL
    + """
SELECT row_number() OVER (ORDER BY asin, reviewerID)::INTEGER AS rank, asin, reviewerID, rating, reviewText,
       summary, title, categories, reviewTime, reviewerName, unixReviewTime, help, rev_len,
       reviewerID_code, asin_code
FROM coded ORDER BY asin, reviewerID LIMIT 5
"""
)


def count_clean_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
