"""Fixed schemas of the review data model.

Every field is nullable.  Reviews are keyed by ``(asin, reviewerID)`` and
products by ``asin``; ``asin`` is a string product id and is never a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEW_COLUMNS = [
    "reviewerID",
    "asin",
    "reviewerName",
    "helpful",
    "reviewText",
    "overall",
    "summary",
    "unixReviewTime",
    "reviewTime",
]

PRODUCT_COLUMNS = ["asin", "title", "price", "brand", "categories"]

JOINED_COLUMNS = REVIEW_COLUMNS + ["title", "price", "brand", "categories"]

CLEAN_COLUMNS = [
    "asin",
    "categories",
    "reviewText",
    "reviewTime",
    "reviewerID",
    "reviewerName",
    "summary",
    "title",
    "unixReviewTime",
    "rating",
    "help",
    "rev_len",
    "reviewerID_code",
    "asin_code",
]

REVIEW_KEY = ["asin", "reviewerID"]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.TimestampType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)

JOINED_SCHEMA = T.StructType(list(REVIEW_SCHEMA.fields) + list(PRODUCT_SCHEMA.fields[1:]))

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("unixReviewTime", T.TimestampType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("help", T.IntegerType()),
        T.StructField("rev_len", T.IntegerType()),
        T.StructField("reviewerID_code", T.IntegerType()),
        T.StructField("asin_code", T.IntegerType()),
    ]
)
