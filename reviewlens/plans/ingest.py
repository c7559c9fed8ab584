"""Ingest jobs: parse delivered files, store keyed tables, merge deliveries,
validate stored rows and hand tables to other tools.

Jobs that store tables take a ``target`` folder; by default each run gets a
new folder under the session's checkpoint folder.  Every write overwrites its
target with deterministic content, so a rerun after a stop yields the same
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.keyed import latest_first, null_key_filter, pick_per_key
from ..operators.versions import compare_versions
from ..schemas import CLEAN_SCHEMA, JOINED_COLUMNS, JOINED_SCHEMA, PRODUCT_COLUMNS, REVIEW_COLUMNS, REVIEW_KEY
from ..session import work_dir
from ..sources import ratings as rating_files
from ..sources.review_json import (
    dropped_line_counts,
    parse_product_json,
    parse_product_lines,
    parse_review_json,
    parse_review_lines,
    read_json_inferred,
)
from ..sources.sinks import read_clean_csv, read_json_lines, write_clean_csv, write_json, write_keyed_table
from ..sources.tables import load
from . import base

# Review lines parsed as strict JSON objects, written in SQL for the tests.
PARSED_REVIEW_LINES_SQL = """
parsed AS (
  SELECT source_file, line_no, CAST(json(t) AS JSON) AS j FROM (
    SELECT source_file, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM review_lines)
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
),
delivered AS (
  SELECT source_file, line_no,
         j->>'reviewerID' AS reviewerID, j->>'asin' AS asin, j->>'reviewerName' AS reviewerName,
         CAST(to_json(CAST(j->'helpful' AS BIGINT[])) AS VARCHAR) AS helpful,
         j->>'reviewText' AS reviewText, CAST(j->>'overall' AS DOUBLE) AS overall, j->>'summary' AS summary,
         to_timestamp(CAST(j->>'unixReviewTime' AS BIGINT)) AS unixReviewTime, j->>'reviewTime' AS reviewTime
  FROM parsed
)"""


def review_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Parsed review lines with their file and line number."""
    return parse_review_lines(load(spark, root, "review_lines"))


def product_dump(spark: SparkSession, root: str) -> DataFrame:
    """Parsed product metadata lines with their file and line number."""
    return parse_product_lines(load(spark, root, "product_lines"))


def read_product_lines(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Typed product rows from the loose-JSON metadata dump.  Per-file counts of lines
    read and dropped are written to ``report`` (default: a new work folder)."""
    lines = load(spark, root, "product_lines")
    report = report or work_dir(spark, "product_line_drops")
    ok = parse_product_json("line")["asin"].isNotNull()
    dropped_line_counts(lines, ok).write.mode("overwrite").parquet(report)
    return parse_product_lines(lines)


def read_ratings_int(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed integer rating triples; bad lines go to ``quarantine`` with file, line
    number, text and reason."""
    lines = load(spark, root, "rating_lines")
    quarantine = quarantine or work_dir(spark, "rating_quarantine")
    rating_files.int_rating_quarantine(lines).write.mode("overwrite").parquet(quarantine)
    return rating_files.parse_int_ratings(lines)


READ_RATINGS_INT_SQL = """
WITH parts AS (
  SELECT source_file, line_no, string_split(line, ',') AS f FROM rating_lines
  WHERE source_file LIKE 'ratings_int/%'
)
SELECT source_file, line_no, CAST(trim(f[1]) AS BIGINT) AS "user", CAST(trim(f[2]) AS BIGINT) AS item,
       CAST(trim(f[3]) AS DOUBLE) AS rating
FROM parts
WHERE len(f) >= 3 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[2]), '[+-]?[0-9]+')
  AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""


def read_ratings_asin(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """String-keyed (asin, reviewerID) rating triples; bad lines are quarantined."""
    lines = load(spark, root, "rating_lines")
    quarantine = quarantine or work_dir(spark, "rating_quarantine")
    rating_files.asin_rating_quarantine(lines).write.mode("overwrite").parquet(quarantine)
    return rating_files.parse_asin_ratings(lines)


READ_RATINGS_ASIN_SQL = """
WITH parts AS (
  SELECT source_file, line_no, string_split(line, ',') AS f FROM rating_lines
  WHERE source_file LIKE 'ratings_asin/%'
)
SELECT source_file, line_no, trim(f[1]) AS item, trim(f[2]) AS "user", CAST(trim(f[3]) AS DOUBLE) AS rating
FROM parts
WHERE len(f) >= 3 AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
"""


def read_reviews_inferred(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Review lines read with no declared schema: names and types inferred from the data."""
    staging = staging or work_dir(spark, "review_lines_text")
    lines = load(spark, root, "review_lines")
    return read_json_inferred(spark, lines, staging)


def write_keyed_reviews(
    spark: SparkSession, root: str, target: str | None = None, rejected: str | None = None
) -> DataFrame:
    """Store the review table keyed by (asin, reviewerID) and return the stored table.
    Rows with a null key part are set aside in ``rejected`` and counted."""
    target = target or work_dir(spark, "keyed_reviews")
    rejected = rejected or work_dir(spark, "rejected_reviews")
    write_keyed_table(base.reviews(spark, root).select(*REVIEW_COLUMNS), target, REVIEW_KEY, rejected_location=rejected)
    return spark.read.parquet(target)


def _keyed_sql(source: str, cols: list[str]) -> str:
    others = [c for c in cols if c not in ("asin", "reviewerID")]
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in others)
    return f"""
SELECT {', '.join(cols)} FROM (
  SELECT *, row_number() OVER (PARTITION BY asin, reviewerID
                               ORDER BY unixReviewTime DESC NULLS LAST, {order}) AS rn
  FROM {source} WHERE asin IS NOT NULL AND reviewerID IS NOT NULL) WHERE rn = 1"""


WRITE_KEYED_REVIEWS_SQL = _keyed_sql("reviews", REVIEW_COLUMNS)


def load_separate_tables(
    spark: SparkSession, root: str, reviews_target: str | None = None, products_target: str | None = None
) -> DataFrame:
    """Parse delivered review and product lines and store them as two keyed tables:
    reviews by (asin, reviewerID), products by asin.  Returns the stored reviews."""
    reviews_target = reviews_target or work_dir(spark, "keyed_reviews")
    products_target = products_target or work_dir(spark, "keyed_products")
    reviews = review_deliveries(spark, root).select(*REVIEW_COLUMNS)
    products = product_dump(spark, root).select(*PRODUCT_COLUMNS)
    write_keyed_table(products, products_target, ["asin"], time_col=None)
    write_keyed_table(reviews, reviews_target, REVIEW_KEY)
    return spark.read.parquet(reviews_target)


LOAD_SEPARATE_TABLES_SQL = "WITH" + PARSED_REVIEW_LINES_SQL + _keyed_sql("delivered", REVIEW_COLUMNS)


def load_joined_reviews(
    spark: SparkSession, root: str, target: str | None = None, report: str | None = None
) -> DataFrame:
    """Parse review and product lines, join each review with its product rows and
    store one row per (asin, reviewerID).  Per-file counts of lines read and dropped
    as unparsable are written to ``report``.  Returns the stored table."""
    target = target or work_dir(spark, "joined_reviews")
    report = report or work_dir(spark, "joined_reviews_dropped")
    review_lines = load(spark, root, "review_lines")
    product_lines = load(spark, root, "product_lines")
    dropped_line_counts(review_lines, parse_review_json("line").isNotNull()).unionByName(
        dropped_line_counts(product_lines, parse_product_json("line").isNotNull())
    ).write.mode("overwrite").parquet(report)
    reviews = review_deliveries(spark, root).select(*REVIEW_COLUMNS)
    products = product_dump(spark, root).select(*PRODUCT_COLUMNS)
    joined = reviews.join(products, "asin", "inner").select(*JOINED_COLUMNS)
    write_keyed_table(joined, target, REVIEW_KEY)
    return spark.read.parquet(target)


def merged_reviews(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Stored and delivered reviews with one row per value of ``keys``; rows without an asin or a
    reviewerID are left out.

    The latest unixReviewTime wins (null oldest).  On equal times a delivered row beats a
    stored one, a later delivery (file, then line) beats an earlier one, and among stored
    rows the smallest in the other columns wins.  Each side is first reduced to one
    candidate per key by a map-side combined aggregation, then the two are compared."""
    stored = base.reviews(spark, root).select(*REVIEW_COLUMNS).where(null_key_filter(REVIEW_KEY))
    stored = pick_per_key(stored, keys, [latest_first("unixReviewTime")])
    delivered = review_deliveries(spark, root).where(null_key_filter(REVIEW_KEY))
    rest = [c for c in REVIEW_COLUMNS if c not in keys]
    newest = delivered.groupBy(*keys).agg(
        F.max(F.struct(F.col("unixReviewTime").alias("__t"), "source_file", "line_no", *rest)).alias("__d")
    )
    newest = newest.select(*keys, *[F.col(f"__d.{c}").alias(c) for c in rest])
    both = stored.withColumn("__origin", F.lit(1)).unionByName(newest.withColumn("__origin", F.lit(0)))
    return pick_per_key(both, keys, [latest_first("unixReviewTime"), F.col("__origin")]).select(*REVIEW_COLUMNS)


def merge_review_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert delivered review lines into the stored review table: the latest version of each review stays."""
    target = target or work_dir(spark, "merged_reviews")
    merged_reviews(spark, root, REVIEW_KEY).sortWithinPartitions(*REVIEW_KEY).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def merge_product_dump(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the newer product dump into the stored products, one row per asin.  An
    asin in the dump takes the row of its last line entirely; others are kept."""
    target = target or work_dir(spark, "merged_products")
    stored = pick_per_key(base.products(spark, root).select(*PRODUCT_COLUMNS).where(F.col("asin").isNotNull()), ["asin"], [])
    dump = product_dump(spark, root)
    rest = [c for c in PRODUCT_COLUMNS if c != "asin"]
    last = dump.groupBy("asin").agg(F.max(F.struct("source_file", "line_no", *rest)).alias("__d"))
    last = last.select("asin", *[F.col(f"__d.{c}").alias(c) for c in rest])
    merged = stored.join(last.select("asin"), "asin", "left_anti").unionByName(last)
    merged.sortWithinPartitions("asin").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def metadata_reload_impact(spark: SparkSession, root: str) -> DataFrame:
    """What loading the newer metadata dump in place of the stored products would do: the
    products it adds, drops or changes, and how many stored reviews each concerns."""
    one_per_asin = lambda df: pick_per_key(df.select(*PRODUCT_COLUMNS).where(F.col("asin").isNotNull()), ["asin"], [])
    changes = compare_versions(one_per_asin(base.products(spark, root)), one_per_asin(product_dump(spark, root)), "asin")
    reviewed = base.reviews(spark, root).groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    return changes.join(reviewed, "asin", "left").select(
        "asin",
        "change",
        "changed_fields",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
    )


def review_problems(df: DataFrame) -> DataFrame:
    """Add ``problems``: the names of the rules a stored review row breaks, in order
    null_key, bad_rating, bad_helpful, bad_time; empty for a valid row."""
    helpful = r"^\[\s*([0-9]+)\s*,\s*([0-9]+)\s*\]$"
    a = F.regexp_extract("helpful", helpful, 1).try_cast("bigint")
    b = F.regexp_extract("helpful", helpful, 2).try_cast("bigint")
    day = utc_date("unixReviewTime")
    expected_time = F.concat(
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lit(" "),
        F.dayofmonth(day).cast("string"),
        F.lit(", "),
        F.lpad(F.year(day).cast("string"), 4, "0"),
    )
    rules = [
        ("null_key", F.col("asin").isNull() | F.col("reviewerID").isNull()),
        (
            "bad_rating",
            F.col("overall").isNull() | F.isnan("overall") | ~F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0),
        ),
        (
            "bad_helpful",
            F.col("helpful").isNull() | ~F.col("helpful").rlike(helpful) | a.isNull() | b.isNull() | (a > b),
        ),
        (
            "bad_time",
            F.col("unixReviewTime").isNull()
            | F.col("reviewTime").isNull()
            | (F.col("reviewTime") != expected_time),
        ),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules])
    return df.withColumn("problems", F.filter(flags, lambda x: x.isNotNull()))


def review_quarantine(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate every stored review row.  Valid rows are written to the accepted table
    and rows with problems to the quarantine table (one pass, two partitions of one
    write); every row is returned with its problems."""
    target = target or work_dir(spark, "review_validation")
    checked = review_problems(base.reviews(spark, root).select(*REVIEW_COLUMNS))
    status = F.when(F.size("problems") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)
    return spark.read.parquet(target).select(*REVIEW_COLUMNS, "problems")


def late_review_deliveries(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per delivery day: records delivered, records more than ``late_days`` after the
    review day, and the largest delay in days."""
    parsed = review_deliveries(spark, root)
    delivery_day = F.to_date(F.regexp_extract("source_file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    delay = F.datediff(F.col("delivery_day"), utc_date("unixReviewTime"))
    return (
        parsed.withColumn("delivery_day", delivery_day)
        .groupBy("delivery_day")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(delay > late_days, F.lit(1))).alias("n_late"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
    )


LATE_REVIEW_DELIVERIES_SQL = (
    "WITH"
    + PARSED_REVIEW_LINES_SQL
    + """,
d AS (SELECT CAST(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_day,
             CAST(timezone('UTC', unixReviewTime) AS DATE) AS review_day FROM delivered)
SELECT delivery_day, count(*) AS n_records,
       count(CASE WHEN delivery_day - review_day > 30 THEN 1 END) AS n_late,
       CAST(max(delivery_day - review_day) AS INTEGER) AS max_delay_days
FROM d GROUP BY delivery_day
"""
)


def export_joined_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the joined table as JSON lines and read it back with the fixed schema."""
    target = target or work_dir(spark, "joined_json")
    write_json(base.joined(spark, root), target)
    return read_json_lines(spark, target, JOINED_SCHEMA)


def export_clean_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the clean table as headed CSV and read it back with the clean types."""
    target = target or work_dir(spark, "clean_csv")
    write_clean_csv(base.clean(spark, root, with_codes=True), target)
    return read_clean_csv(spark, target, CLEAN_SCHEMA)
