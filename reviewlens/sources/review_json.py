"""Review and product records delivered as JSON lines.

A raw line is parsed with ``from_json`` as the only element of an array, so a
malformed line (cut off, empty, with an undefined escape such as ``\\x``, or with
anything after the object) is recognised and dropped in the same pass, with no
Python in the loop.  Fields are read as text and then cast, so a number in quotes
does not cost the record.  Review lines must be strict JSON objects; product lines
are loose JSON (single-quoted strings allowed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import compact_json, epoch_to_timestamp
from ..schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS

# Fields that are not text once parsed.
REVIEW_CASTS = {"overall": "double", "unixReviewTime": "bigint"}
PRODUCT_CASTS = {"price": "double"}

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

LOOSE_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}


def _trimmed(line) -> Column:
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def _is_object(trimmed: Column) -> Column:
    return trimmed.startswith("{") & trimmed.endswith("}")


def _single_object(line: Column, columns: list[str], casts: dict[str, str], options: dict[str, str]) -> tuple[Column, dict[str, Column]]:
    """Whether a line is exactly one JSON object, and its fields with their types."""
    t = _trimmed(line)
    schema = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    found = F.from_json(F.concat(F.lit("["), t, F.lit("]")), schema, options)
    record = F.get(found, F.lit(0))
    number = lambda c: F.trim(record[c]).try_cast("double").try_cast(casts[c])
    fields = {c: number(c) if c in casts else record[c] for c in columns}
    return _is_object(t) & (F.size(found) == 1) & record.isNotNull(), fields


def parse_review_json(line) -> Column:
    """Struct of the nine review fields parsed from one strict JSON line, or null when
    the line is not one strict JSON object.  helpful becomes compact JSON text and
    unixReviewTime a UTC instant."""
    line = F.col(line) if isinstance(line, str) else line
    ok, j = _single_object(line, REVIEW_COLUMNS, REVIEW_CASTS, STRICT_JSON)
    fields = []
    for name in REVIEW_COLUMNS:
        v = j[name]
        if name == "helpful":
            v = compact_json(v, "array<bigint>")
        elif name == "unixReviewTime":
            v = epoch_to_timestamp(v)
        fields.append(v.alias(name))
    return F.when(ok, F.struct(*fields))


def parse_product_json(line) -> Column:
    """Struct of the five product fields parsed from one loose JSON line, or null when
    the line is not such an object.  categories becomes compact JSON text."""
    line = F.col(line) if isinstance(line, str) else line
    ok, j = _single_object(line, PRODUCT_COLUMNS, PRODUCT_CASTS, LOOSE_JSON)
    fields = []
    for name in PRODUCT_COLUMNS:
        v = j[name]
        if name == "categories":
            v = compact_json(v, "array<array<string>>")
        fields.append(v.alias(name))
    return F.when(ok, F.struct(*fields))


def parse_review_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Typed review rows from raw lines; unparsable lines yield nothing."""
    parsed = lines.select(*keep, parse_review_json(line_col).alias("__r"))
    return parsed.where(F.col("__r").isNotNull()).select(*keep, *[F.col(f"__r.{c}").alias(c) for c in REVIEW_COLUMNS])


def parse_product_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Typed product rows from raw loose-JSON lines; unreadable lines and records
    without an asin yield nothing."""
    parsed = lines.select(*keep, parse_product_json(line_col).alias("__p"))
    return parsed.where(F.col("__p.asin").isNotNull()).select(
        *keep, *[F.col(f"__p.{c}").alias(c) for c in PRODUCT_COLUMNS]
    )


def dropped_line_counts(lines: DataFrame, parsed_ok: Column, file_col: str = "source_file") -> DataFrame:
    """Per file: lines read and lines dropped as unreadable."""
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(parsed_ok, 0).otherwise(1)).cast("bigint").alias("n_dropped"),
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read review JSON-lines files (plain or gzipped) with the fixed review schema."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_review_lines(lines, keep=())


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read product metadata JSON-lines files (plain or gzipped, loose JSON)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_product_lines(lines, keep=())


def read_json_inferred(spark: SparkSession, lines: DataFrame, staging: str, line_col: str = "line") -> DataFrame:
    """Parse JSON lines with no declared schema: field names and types are inferred
    from the data by Spark's JSON reader.  The lines are staged as text files in
    ``staging`` so inference and parsing run natively on the executors."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite").text(staging)
    return spark.read.json(staging)


def also_bought(lines: DataFrame) -> DataFrame:
    """``asin``, ``title`` and ``also_bought`` of the last record of each product.

    The links are the distinct strings in the list of that name in the field ``related``;
    there are none where it has another form."""
    ok, j = _single_object(F.col("line"), ["asin", "title", "related"], {}, LOOSE_JSON)
    listed = F.try_variant_get(F.try_parse_json(j["related"]), "$.also_bought", "array<variant>")
    texts = F.filter(listed, lambda x: F.schema_of_variant(x) == "STRING")
    links = F.array_distinct(F.transform(texts, lambda x: F.variant_get(x, "$", "string")))
    records = lines.where(ok & j["asin"].isNotNull()).select(
        j["asin"].alias("asin"), F.struct("source_file", "line_no", j["title"].alias("title"), links.alias("links")).alias("r")
    )
    last = records.groupBy("asin").agg(F.max("r").alias("r"))
    return last.select("asin", "r.title", F.coalesce("r.links", F.array().cast("array<string>")).alias("also_bought"))
