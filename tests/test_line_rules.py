"""What counts as a record, and what survives a round trip.  All lines are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewlens.sources.review_json import parse_product_json, parse_review_json
from reviewlens.sources.sinks import read_clean_csv, write_clean_csv
from reviewlens.streaming.deliveries import _committed


def test_only_a_single_object_is_a_review(spark):
    good = '{"asin":"B1","reviewerID":"A1","overall":%s,"unixReviewTime":%s,"helpful":[0, 1]}'
    lines = [
        good % ("5.0", "1390694400"),
        good % ('"5.0"', "1390694400.0"),
        good % ("5.0", "1") + " junk }",
        good % ("5.0", "1") + ' {"x":1}',
        good % ("5.0", "1") + ',{"x":1}',
        "",
        "[]",
    ]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "n int, line string")
    found = rows.select("n", parse_review_json("line").alias("r")).where("r is not null").orderBy("n").collect()
    assert [r["n"] for r in found] == [0, 1]
    assert found[0]["r"] == found[1]["r"] and found[0]["r"]["overall"] == 5.0 and found[0]["r"]["helpful"] == "[0,1]"


def test_quoted_price_keeps_the_product(spark):
    rows = spark.createDataFrame([("{'asin':'B1','price':'3.5','categories':[['a']]}",)], "line string")
    assert rows.select(parse_product_json("line").alias("p")).select("p.price").first()[0] == 3.5


def test_csv_keeps_texts_that_look_like_the_null_marker(spark, tmp_path):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(["\\N", "\\\\N", None, "", "\\", 'a\\"b'])], "n int, t string")
    write_clean_csv(rows, str(tmp_path / "out"))
    found = read_clean_csv(spark, str(tmp_path / "out"), rows.schema).orderBy("n").collect()
    assert found == rows.orderBy("n").collect()


def test_csv_of_one_large_partition_is_written_as_several_files(spark, tmp_path):
    rows = spark.createDataFrame([(k, f"line\n{k}") for k in range(25)], "n int, t string").coalesce(1)
    write_clean_csv(rows, str(tmp_path / "out"), rows_per_file=10)
    assert len(list((tmp_path / "out").glob("part-*"))) == 3
    assert read_clean_csv(spark, str(tmp_path / "out"), rows.schema).orderBy("n").collect() == rows.orderBy("n").collect()


def test_unreadable_table_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert _committed(spark, str(tmp_path / "none"), 3, "a string").count() == 0
    (tmp_path / "table" / "batch_id=1").mkdir(parents=True)
    (tmp_path / "table" / "batch_id=1" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        _committed(spark, str(tmp_path / "table"), 3, "a string").select(F.max("a")).collect()
