"""Ingest jobs: parsing, keyed writes, merges, validation and round trips."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import base, ingest
from reviewlens.schemas import REVIEW_COLUMNS

from .conftest import data_root
from .oracle import assert_same, duck, spark_rows

SQL_CASES = [
    ("write_keyed_reviews", ingest.write_keyed_reviews, ingest.WRITE_KEYED_REVIEWS_SQL),
    ("load_separate_tables", ingest.load_separate_tables, ingest.LOAD_SEPARATE_TABLES_SQL),
    ("late_review_deliveries", ingest.late_review_deliveries, ingest.LATE_REVIEW_DELIVERIES_SQL),
    ("read_ratings_int", ingest.read_ratings_int, ingest.READ_RATINGS_INT_SQL),
    ("read_ratings_asin", ingest.read_ratings_asin, ingest.READ_RATINGS_ASIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, name, job, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exports_round_trip(spark, scale):
    root = os.path.join(data_root(), scale)
    joined = base.joined(spark, root)
    assert spark_rows(ingest.export_joined_json(spark, root)) == spark_rows(joined)
    clean = base.clean(spark, root, with_codes=True)
    assert spark_rows(ingest.export_clean_csv(spark, root)) == spark_rows(clean)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    from reviewlens.schemas import CLEAN_SCHEMA
    from reviewlens.sources.sinks import read_clean_csv, write_clean_csv

    texts = ["", None, "  padded  ", 'say "hi", ok', "line\nbreak", "tab\there", "back\\slash\"", "\\n is not a newline"]
    rows = [
        ("B1", "[]", t, "01 1, 2000", f"A{i}", "n", "s", "t", None, 5.0, 1, 3, i, 0)
        for i, t in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    write_clean_csv(df, scratch + "/csv")
    back = read_clean_csv(spark, scratch + "/csv", CLEAN_SCHEMA)
    assert spark_rows(back) == spark_rows(df)


def test_review_lines_parse_rules(spark):
    from reviewlens.sources.review_json import parse_review_lines

    # Made-up delivery lines for the test.
    lines = [
        '{"reviewerID": "A1", "asin": "B1", "helpful": [0, 3], "overall": 4.0, "unixReviewTime": 1390694400}',
        '  {"reviewerID": "A2", "asin": "B1", "style": {"x": 1}}\t',
        '{"reviewerID": "A3", "asin": "B1", "summary": "Caf\\xe9"}',
        '{"reviewerID": "A4", "asin": "B',
        "",
        "{'reviewerID': 'A5'}",
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line string")
    out = {r["reviewerID"]: r for r in parse_review_lines(df).collect()}
    assert sorted(out) == ["A1", "A2"]
    assert out["A1"]["helpful"] == "[0,3]"
    assert out["A1"]["unixReviewTime"].isoformat().startswith("2014-01-26T00:00")
    assert out["A2"]["reviewerName"] is None


def test_product_lines_parse_rules(spark):
    from reviewlens.sources.review_json import parse_product_lines

    # Made-up metadata lines for the test.
    lines = [
        "{'asin': 'b', 'categories': [['X', 'Y']], 'price': 3.5}",
        '{"asin": "c", "title": "Don\'t", "brand": " Pad "}',
        "not json",
        "{'asin': 'd', 'title': 'Caf\\xe9'}",
        "{'title': 'no asin'}",
        "{'asin': 'e', 'categories': [['Café & Co']]}",
    ]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "source_file string, line_no bigint, line string")
    out = {r["asin"]: r for r in parse_product_lines(df).collect()}
    assert sorted(out) == ["b", "c", "e"]
    assert out["b"]["categories"] == '[["X","Y"]]'
    assert out["c"]["title"] == "Don't" and out["c"]["brand"] == " Pad "
    assert out["e"]["categories"] == '[["Café & Co"]]'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_joined_is_keyed_join_of_parsed_lines(spark, scale):
    root = os.path.join(data_root(), scale)
    stored = ingest.load_joined_reviews(spark, root)
    con = duck(root)
    con.register("parsed_products", ingest.product_dump(spark, root).toPandas())
    sql = (
        "WITH" + ingest.PARSED_REVIEW_LINES_SQL + """,
joined AS (SELECT d.reviewerID, d.asin, d.reviewerName, d.helpful, d.reviewText, d.overall, d.summary,
                  d.unixReviewTime, d.reviewTime, p.title, p.price, p.brand, p.categories
           FROM delivered d JOIN parsed_products p ON d.asin = p.asin)"""
        + ingest._keyed_sql("joined", stored.columns)
    )
    assert_same(stored, con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merges_are_idempotent_and_keyed(spark, scale, scratch):
    root = os.path.join(data_root(), scale)
    first = ingest.merge_review_deliveries(spark, root, scratch + "/m1")
    first_rows = spark_rows(first)
    again = ingest.merge_review_deliveries(spark, root, scratch + "/m1")
    assert first_rows == spark_rows(again)
    assert again.groupBy("asin", "reviewerID").count().where("count > 1").count() == 0
    stored_keys = base.reviews(spark, root).where("asin is not null and reviewerID is not null").select("asin", "reviewerID").distinct()
    delivered_keys = ingest.review_deliveries(spark, root).where("asin is not null and reviewerID is not null").select("asin", "reviewerID").distinct()
    assert again.count() == stored_keys.union(delivered_keys).distinct().count()
    products = ingest.merge_product_dump(spark, root, scratch + "/p1")
    assert products.groupBy("asin").count().where("count > 1").count() == 0
    product_rows = spark_rows(products)
    assert product_rows == spark_rows(ingest.merge_product_dump(spark, root, scratch + "/p1"))


def test_review_quarantine_rules(spark):
    from reviewlens.plans.ingest import review_problems

    import datetime as dt

    t = dt.datetime(2012, 3, 7, tzinfo=dt.timezone.utc)
    rows = [
        ("A", "B", "n", "[0, 0]", "x", 5.0, "s", t, "03 7, 2012"),
        (None, "B", "n", "[0,0]", "x", 5.0, "s", t, "03 7, 2012"),
        ("A", "B", "n", "[3,1]", "", float("nan"), "s", t, "03 07, 2012"),
        ("A", "B", "n", None, "x", 4.5, "s", None, None),
    ]
    df = spark.createDataFrame(rows, base.reviews(spark, os.path.join(data_root(), "sf0.001")).select(*REVIEW_COLUMNS).schema)
    got = [r["problems"] for r in review_problems(df).collect()]
    assert got == [[], ["null_key"], ["bad_rating", "bad_helpful", "bad_time"], ["bad_rating", "bad_helpful", "bad_time"]]
