"""Sinks: keyed tables, JSON-lines exports and headed CSV hand-offs.

A keyed table behaves like a primary-keyed store: one row per key (repeated
keys are upserts, the latest version winning) and rows with a null key part
rejected.  Writes overwrite the target with deterministic content, so writing
twice, or again after a stop, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keyed import latest_per_key, null_key_rows, pick_per_key

# CSV settings that survive a round trip: null is written as the marker \N, an
# empty string as "", white space is never trimmed and quotes are doubled.  A text
# that begins with a backslash gets another one, so no text looks like the marker.
NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_keyed_table(
    df: DataFrame,
    location: str,
    keys: Sequence[str] = ("asin", "reviewerID"),
    time_col: str | None = "unixReviewTime",
    format: str = "parquet",
    sort_by: Sequence[str] | None = None,
    rejected_location: str | None = None,
    **options,
) -> dict[str, int]:
    """Overwrite ``location`` with one row per non-null key and report what was rejected.

    With ``time_col`` the latest version of a key wins (null oldest); otherwise, and
    on ties, the row smallest in the other columns.  Files are sorted on the key
    within each partition.  Rows with a null key part are counted and, with
    ``rejected_location``, set aside there."""
    keys = list(keys)
    bad = null_key_rows(df, keys)
    if rejected_location:
        bad.write.mode("overwrite").format(format).save(rejected_location)
        rejected = df.sparkSession.read.format(format).load(rejected_location).count()
    else:
        rejected = bad.count()
    if time_col:
        keyed = latest_per_key(df, keys, time_col)
    else:
        keyed = pick_per_key(df.where(F.col(keys[0]).isNotNull()), keys, [])
        for k in keys[1:]:
            keyed = keyed.where(F.col(k).isNotNull())
    order = list(sort_by or keys)
    keyed.sortWithinPartitions(*order).write.mode("overwrite").format(format).options(**options).save(location)
    return {"rows_rejected": rejected}


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export as JSON lines; timestamps keep their instant (offset written)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def _texts(df: DataFrame, change) -> DataFrame:
    """Change the string columns that begin with a backslash."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(df[c].startswith("\\"), change(df[c])).otherwise(df[c]) for c in names})


def write_clean_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write headed CSV that reads back unchanged with ``read_clean_csv``.

    Texts may hold line breaks, so each file is read by one task.  Files of at most
    ``rows_per_file`` rows keep such a task small."""
    escaped = _texts(df, lambda c: F.concat(F.lit("\\"), c))
    escaped.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by ``write_clean_csv`` with declared types."""
    written = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return _texts(written, lambda c: F.substring(c, F.lit(2), F.length(c)))
