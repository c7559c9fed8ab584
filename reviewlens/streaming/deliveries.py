"""Structured Streaming jobs over review deliveries.

The source is a folder of delivered line records ``(source_file, line_no,
line)`` stored as Parquet, one sub-folder per delivery day; new files are
picked up as they arrive, oldest first.  Lines are parsed with the fixed
review schema; unparsable lines yield nothing.  The delivery day is the logical
batch: a micro-batch may hold many delivery days and every rule is applied per
delivery day in arrival order, so results do not depend on how many files a
micro-batch takes.

Every sink is written with ``foreachBatch`` into partitions named by the batch
id and overwritten in place, so a batch that is re-run after a stop rewrites
exactly its own output: the streaming checkpoint records which files were
consumed, and the batch outputs make the results exactly-once.

* ``run_review_upsert`` keeps a keyed review table (one row per (asin,
  reviewerID); latest unixReviewTime wins, then the later arrival).  Each batch
  writes a new version of the table from the previous version and the batch.
  Arrival order (delivery day, file, line) is kept with every row, so the
  final table does not depend on how deliveries are cut into batches.
* ``run_product_rating_stats`` maintains per-product rating counts and means
  next to the keyed table, recomputing only the products a batch touches.
* ``run_merge_activity`` tells, per delivery day, how many records added a review to
  the keyed table, edited one or left it as it was.
* ``run_daily_review_counts`` counts reviews per review day with a 30-day
  watermark: a delivery day drops records older than the latest review time of
  all earlier delivery days minus 30 days.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..schemas import REVIEW_COLUMNS, REVIEW_KEY
from ..sources.review_json import parse_review_lines

LINE_SCHEMA = "source_file string, line_no bigint, line string"
ARRIVAL = ["__day", "source_file", "line_no"]


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """Delivered line records as a stream, oldest files first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def _parsed_with_arrival(lines: DataFrame) -> DataFrame:
    parsed = parse_review_lines(lines)
    day = F.regexp_extract("source_file", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return parsed.withColumn("__day", day)


def _latest_arrival(df: DataFrame) -> DataFrame:
    """One row per key: the latest unixReviewTime (null oldest), then the later arrival."""
    rest = [c for c in REVIEW_COLUMNS if c not in REVIEW_KEY]
    picked = df.groupBy(*REVIEW_KEY).agg(
        F.max(F.struct(F.col("unixReviewTime").alias("__t"), *ARRIVAL, *rest)).alias("__p")
    )
    return picked.select(*REVIEW_KEY, *[F.col(f"__p.{c}").alias(c) for c in ARRIVAL + rest])


def _committed(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of batch partitions committed before ``batch_id``; none if the path does not exist yet.

    A table that is there but cannot be read is an error: going on would lose its rows."""
    schema += ", batch_id long"
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch_id") < batch_id)


_KEYED_SCHEMA = (
    "asin string, reviewerID string, __day string, source_file string, line_no bigint, reviewerName string, "
    "helpful string, reviewText string, overall double, summary string, unixReviewTime timestamp, reviewTime string"
)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _last_version(spark: SparkSession, versions: str, batch_id: int) -> DataFrame:
    prior = _committed(spark, versions, batch_id, _KEYED_SCHEMA)
    last = prior.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], _KEYED_SCHEMA)
    return prior.where(F.col("batch_id") == last).drop("batch_id")


def _upsert_batch(spark: SparkSession, target: str, stats: str | None):
    versions = f"{target}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_with_arrival(batch).where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
        previous = _last_version(spark, versions, batch_id)
        merged = _latest_arrival(previous.unionByName(parsed.select(*previous.columns)))
        _write_partition(merged, versions, batch_id)
        if stats is not None:
            _refresh_stats(spark, f"{stats}", versions, batch_id, parsed.select("asin").distinct())

    return handle


_STATS_SCHEMA = "asin string, n_ratings bigint, mean_rating double"


def product_stats(keyed: DataFrame) -> DataFrame:
    rated = keyed.where(F.col("overall").isNotNull() & ~F.isnan("overall"))
    return rated.groupBy("asin").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("overall").alias("mean_rating"))


def _refresh_stats(spark: SparkSession, stats: str, versions: str, batch_id: int, touched: DataFrame) -> None:
    """New stats version: untouched products carried over, touched ones recomputed
    from the new keyed version."""
    prior = _committed(spark, stats, batch_id, _STATS_SCHEMA)
    last = prior.agg(F.max("batch_id")).first()[0]
    carried = (
        prior.where(F.col("batch_id") == last).drop("batch_id").join(touched, "asin", "left_anti")
        if last is not None
        else spark.createDataFrame([], _STATS_SCHEMA)
    )
    current = spark.read.parquet(versions).where(F.col("batch_id") == batch_id).join(touched, "asin", "left_semi")
    _write_partition(carried.unionByName(product_stats(current)), stats, batch_id)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def run_review_upsert(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream deliveries from ``source`` into the keyed review table under ``target``
    and return the current table (nine review columns)."""
    stream = delivery_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(_upsert_batch(spark, target, None)), checkpoint)
    return current_reviews(spark, target)


def current_reviews(spark: SparkSession, target: str) -> DataFrame:
    versions = spark.read.parquet(f"{target}/versions")
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == last).select(*REVIEW_COLUMNS)


def run_product_rating_stats(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream deliveries into the keyed review table and keep per-product rating
    counts and means current; returns the current stats."""
    stream = delivery_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(_upsert_batch(spark, target, f"{target}/stats")), checkpoint)
    stats = spark.read.parquet(f"{target}/stats")
    last = stats.agg(F.max("batch_id")).first()[0]
    return stats.where(F.col("batch_id") == last).select("asin", "n_ratings", "mean_rating")


def merge_effects(records: DataFrame, stored: DataFrame) -> DataFrame:
    """What each of ``records`` does to the keyed table, when they arrive one by one after
    ``stored``: ``effect`` is ``new``, ``edit`` (at least as late as the stored row, with
    another value) or ``noop`` (a repeat or an older version).

    A record meets the latest of all earlier ones of its key, which a running maximum
    gives.  One task sees the records of a key, so what a batch takes in bounds it."""
    rest = [c for c in REVIEW_COLUMNS if c not in REVIEW_KEY]
    version = F.struct(F.col("unixReviewTime").alias("__t"), *ARRIVAL, *rest)
    rows = stored.withColumn("__old", F.lit(True)).unionByName(records.withColumn("__old", F.lit(False)))
    earlier = Window.partitionBy(*REVIEW_KEY).orderBy(F.desc("__old"), *ARRIVAL)
    before = F.max(version).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    met = F.col("__before")
    late_enough = met["__t"].isNull() | F.coalesce(F.col("unixReviewTime") >= met["__t"], F.lit(False))
    same = F.struct(*rest).eqNullSafe(F.struct(*[met[c].alias(c) for c in rest]))
    effect = F.when(met.isNull(), "new").when(late_enough & ~same, "edit").otherwise("noop")
    return rows.withColumn("__before", before).where(~F.col("__old")).withColumn("effect", effect).drop("__old", "__before")


def _activity_batch(spark: SparkSession, target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = _last_version(spark, f"{target}/versions", batch_id)
        parsed = _parsed_with_arrival(batch).where(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull())
        records = parsed.select(*previous.columns)
        count = lambda effect: F.count_if(F.col("effect") == effect)
        activity = merge_effects(records, previous).groupBy(F.col("__day").alias("day")).agg(
            count("new").alias("n_new"), count("edit").alias("n_edits"), count("noop").alias("n_noops")
        )
        _write_partition(activity, f"{target}/activity", batch_id)
        _write_partition(_latest_arrival(previous.unionByName(records)), f"{target}/versions", batch_id)

    return handle


def run_merge_activity(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream deliveries into the keyed review table and count, per delivery day, the
    records that added, edited or did not change a review."""
    stream = delivery_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(_activity_batch(spark, target)), checkpoint)
    activity = spark.read.schema("day string, n_new long, n_edits long, n_noops long, batch_id long").parquet(f"{target}/activity")
    sums = activity.groupBy(F.to_date("day").alias("delivery_day")).agg(*[F.sum(c).alias(c) for c in ("n_new", "n_edits", "n_noops")])
    return sums.select("delivery_day", F.expr("n_new + n_edits + n_noops").alias("n_records"), "n_new", "n_edits", "n_noops")


def _daily_batch(spark: SparkSession, target: str, delay_days: int):
    counts_path = f"{target}/counts"
    marks_path = f"{target}/max_times"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed_with_arrival(batch).where(F.col("unixReviewTime").isNotNull())
        marks = _committed(spark, marks_path, batch_id, "__day string, max_time timestamp")
        # Latest review time per delivery day: one row per day.  A day may come in several batches.
        per_day = parsed.groupBy("__day").agg(F.max("unixReviewTime").alias("max_time"))
        days = marks.select("__day", "max_time").unionByName(per_day).groupBy("__day").agg(F.max("max_time").alias("max_time"))
        earlier = Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
        # Instants are compared as epoch microseconds, independent of any time zone.
        latest = F.max(F.unix_micros("max_time")).over(earlier)
        marks_now = days.withColumn("__wm", latest - F.lit(delay_days * 86_400_000_000))
        accepted = parsed.join(F.broadcast(marks_now.select("__day", "__wm")), "__day").where(
            F.col("__wm").isNull() | (F.unix_micros("unixReviewTime") >= F.col("__wm"))
        )
        counts = accepted.groupBy(utc_date("unixReviewTime").alias("review_day")).agg(
            F.count(F.lit(1)).alias("n_reviews")
        )
        _write_partition(counts, counts_path, batch_id)
        _write_partition(per_day, marks_path, batch_id)

    return handle


def run_daily_review_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, delay_days: int = 30, files_per_batch: int = 1000
) -> DataFrame:
    """Stream deliveries and count accepted reviews per UTC review day."""
    stream = delivery_stream(spark, source, files_per_batch)
    _run(stream.writeStream.foreachBatch(_daily_batch(spark, target, delay_days)), checkpoint)
    counts = spark.read.parquet(f"{target}/counts")
    return counts.groupBy("review_day").agg(F.sum("n_reviews").cast("bigint").alias("n_reviews"))
