"""Jobs about how the review table came to be: its versions, its losses and what was known when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keyed import latest_first, pick_per_key
from ..operators.past_ratings import known_before, past_ratings
from ..schemas import REVIEW_COLUMNS, REVIEW_KEY
from ..session import cut_lineage, work_dir
from ..sources.review_json import parse_review_json
from ..sources.tables import load
from . import base
from .cleaning import CLEAN_ROWS_SQL
from .ingest import PARSED_REVIEW_LINES_SQL, merged_reviews, product_dump

VERSION_KEY = [*REVIEW_KEY, "unixReviewTime"]


def review_version_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every version of each review with the time span in which it was current, so that any
    past state of the review table can be rebuilt.  The history is written to ``target``.

    Versions of a review differ in their time.  The first one without a time counts from
    the start; the last one, without ``valid_to``, is the row of the merged table."""
    target = target or work_dir(spark, "review_history")
    order = Window.partitionBy(*REVIEW_KEY).orderBy(F.asc_nulls_first("unixReviewTime"))
    history = merged_reviews(spark, root, VERSION_KEY).select(
        *REVIEW_COLUMNS,
        F.row_number().over(order).alias("version_no"),
        F.lead("unixReviewTime").over(order).alias("valid_to"),
    )
    history.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


REVIEW_VERSION_HISTORY_SQL = f"""
WITH {PARSED_REVIEW_LINES_SQL},
both_sides AS (
  SELECT {', '.join(REVIEW_COLUMNS)}, 1 AS origin, '' AS source_file, 0 AS line_no FROM reviews
  UNION ALL SELECT {', '.join(REVIEW_COLUMNS)}, 0, source_file, line_no FROM delivered),
versions AS (
  SELECT * FROM both_sides WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY asin, reviewerID, unixReviewTime
    ORDER BY origin, source_file DESC, line_no DESC, reviewerName NULLS FIRST, helpful NULLS FIRST, reviewText NULLS FIRST,
             overall NULLS FIRST, summary NULLS FIRST, reviewTime NULLS FIRST) = 1)
SELECT {', '.join(REVIEW_COLUMNS)}, CAST(row_number() OVER o AS INTEGER) AS version_no, lead(unixReviewTime) OVER o AS valid_to
FROM versions WINDOW o AS (PARTITION BY asin, reviewerID ORDER BY unixReviewTime NULLS FIRST)"""


def reconcile_review_load(spark: SparkSession, root: str, faulty: str | None = None) -> DataFrame:
    """Account for every delivered review line: per file, how many reached the joined table and
    why the others did not.

    Lines that cannot be read, or have no key or no product, are written to ``faulty`` with
    their ``outcome``.  Of records with one key the one that the joined table keeps is
    stored, and of equal records the first line."""
    faulty = faulty or work_dir(spark, "faulty_review_lines")
    lines = load(spark, root, "review_lines").select("source_file", "line_no", "line", parse_review_json("line").alias("r"))
    products = product_dump(spark, root).select(F.col("asin").alias("product")).distinct()
    outcome = (
        F.when(F.col("r").isNull(), "unreadable")
        .when(F.col("r.asin").isNull() | F.col("r.reviewerID").isNull(), "no_key")
        .when(F.col("product").isNull(), "no_product")
        .otherwise("record")
    )
    sorted_out = lines.join(products, F.col("r.asin") == F.col("product"), "left").withColumn("outcome", outcome)
    # A line is kept as text if it is faulty and as a record if it is not: each is parsed and written once.
    is_record = F.col("outcome") == "record"
    parts = cut_lineage(
        sorted_out.select("source_file", "line_no", "outcome", F.when(~is_record, F.col("line")).alias("line"), F.when(is_record, F.col("r")).alias("r"))
    )
    parts.where(~is_record).drop("r").write.mode("overwrite").parquet(faulty)
    records = parts.where(is_record).select("r.*", "source_file", "line_no")
    stored = pick_per_key(records, REVIEW_KEY, [latest_first("unixReviewTime")]).groupBy("source_file").agg(F.count("*").alias("n_stored"))
    count = lambda name: F.count_if(F.col("outcome") == name)
    counts = parts.groupBy("source_file").agg(
        F.count("*").alias("n_lines"), *(count(name).alias(f"n_{name}") for name in ("unreadable", "no_key", "no_product", "record"))
    )
    kept = F.coalesce("n_stored", F.lit(0))
    return counts.join(stored, "source_file", "left").select(
        *("source_file", "n_lines", "n_unreadable", "n_no_key", "n_no_product"), (F.col("n_record") - kept).alias("n_superseded"), kept.alias("n_stored")
    )


def prior_rating_features(spark: SparkSession, root: str) -> DataFrame:
    """For each clean review, what was known of its product's and its reviewer's ratings just
    before it was written: features that do not leak the future.

    Each other review counts as it stood then, so later edits have no effect yet."""
    rated = base.reviews(spark, root).select(*REVIEW_COLUMNS).dropna(subset=[*VERSION_KEY, "overall"]).where(~F.isnan("overall"))
    versions = pick_per_key(rated, VERSION_KEY, []).select("asin", "reviewerID", F.col("unixReviewTime").alias("time"), F.col("overall").alias("rating"))
    rows = cut_lineage(base.clean(spark, root).select("asin", "reviewerID", F.col("unixReviewTime").alias("time"), "rating"))
    known = cut_lineage(known_before(versions, rows))
    of_product = past_ratings(known, "asin", "reviewerID", "product")
    of_reviewer = past_ratings(known, "reviewerID", "asin", "reviewer")
    return rows.drop("time").join(of_product, REVIEW_KEY).join(of_reviewer, REVIEW_KEY)


def _past_sql(group: str, member: str, prefix: str) -> str:
    return f"""{prefix} AS (
  SELECT asin, reviewerID, count(*) AS n, avg(overall) AS mean, max(t) AS latest FROM (
    SELECT c.asin, c.reviewerID, v.overall, v.unixReviewTime AS t FROM clean c JOIN versions v
    ON v.{group} = c.{group} AND v.{member} <> c.{member} AND v.unixReviewTime < c.unixReviewTime
    QUALIFY row_number() OVER (PARTITION BY c.asin, c.reviewerID, v.asin, v.reviewerID ORDER BY v.unixReviewTime DESC) = 1)
  GROUP BY asin, reviewerID)"""


PRIOR_RATING_FEATURES_SQL = (
    CLEAN_ROWS_SQL
    + f""",
versions AS (
  SELECT * FROM reviews
  WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
  QUALIFY row_number() OVER (
    PARTITION BY asin, reviewerID, unixReviewTime
    ORDER BY reviewerName NULLS FIRST, helpful NULLS FIRST, reviewText NULLS FIRST, overall, summary NULLS FIRST, reviewTime NULLS FIRST) = 1),
{_past_sql("asin", "reviewerID", "product")},
{_past_sql("reviewerID", "asin", "reviewer")}
SELECT c.asin, c.reviewerID, c.rating, coalesce(p.n, 0) AS product_n, p.mean AS product_mean,
       CAST(floor((epoch_us(c.unixReviewTime) - epoch_us(p.latest)) / 86400000000) AS INTEGER) AS product_days,
       coalesce(r.n, 0) AS reviewer_n, r.mean AS reviewer_mean,
       CAST(floor((epoch_us(c.unixReviewTime) - epoch_us(r.latest)) / 86400000000) AS INTEGER) AS reviewer_days
FROM clean c LEFT JOIN product p USING (asin, reviewerID) LEFT JOIN reviewer r USING (asin, reviewerID)"""
)
