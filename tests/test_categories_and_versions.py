"""Category trees and table comparisons, on stored tables and on small invented rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.columns import name_paths
from reviewlens.operators.explore import category_paths, category_tree_ratings
from reviewlens.operators.versions import compare_versions
from reviewlens.plans import explore, ingest

from .oracle import assert_same, duck, spark_rows

TEXTS = {
    '[["a","b"],["c"]]': [["a", "b"], ["c"]],
    ' [ ["a"] , [] ]\n': [["a"], []],
    "[]": [],
    "[[]]": [[]],
    '[["a"]] x': None,
    '[["a"]],[["b"]]': None,
    '[["a"]]],[': None,
    '[["a"]],0],[': None,
    "[['a']]": None,
    '[["a",null]]': None,
    '[["a"],null]': None,
    '[["a",1]]': None,
    "[[1]]": None,
    '["a"]': None,
    '{"a":[["b"]]}': None,
    "null": None,
    "": None,
    None: None,
}


def test_only_lists_of_lists_of_strings_hold_names(spark):
    table = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = {r["text"]: r["paths"] for r in table.select("text", name_paths("text").alias("paths")).collect()}
    assert found == TEXTS


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_category_jobs_match_sql(spark, scratch, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    con = duck(root)
    assert_same(explore.product_category_paths(spark, root, f"{scratch}/tree"), con, explore.PRODUCT_CATEGORY_PATHS_SQL)
    assert_same(spark.read.parquet(f"{scratch}/tree"), con, explore.CATEGORY_TREE_RATINGS_SQL)


def test_reviews_count_once_per_node(spark):
    products = spark.createDataFrame(
        [("p", '[["a","b"],["a","b"],["c","b"]]'), ("q", '[["a"]]'), ("r", "[['a']]")], "asin string, categories string"
    )
    clean = spark.createDataFrame([("p", 1.0), ("p", 4.0), ("r", 5.0)], "asin string, rating double")
    paths = category_paths(products)
    assert paths.count() == 7
    found = {tuple(r["node"]): (r["n_products"], r["n_reviews"], r["mean_rating"]) for r in category_tree_ratings(paths, clean).collect()}
    assert found == {("a",): (2, 2, 2.5), ("a", "b"): (1, 2, 2.5), ("c",): (1, 2, 2.5), ("c", "b"): (1, 2, 2.5)}


def test_versions_differ_only_in_real_changes(spark):
    nan = float("nan")
    old = [("same", "x", nan), ("null", None, None), ("gone", "x", 1.0), ("both", "x", 1.0), ("price", "x", nan)]
    new = [("same", "x", nan), ("null", None, None), ("more", None, 2.0), ("both", "X", None), ("price", "x", 0.5)]
    schema = "asin string, title string, price double"
    rows = compare_versions(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "asin").collect()
    assert {r["asin"]: (r["change"], r["changed_fields"]) for r in rows} == {
        "gone": ("dropped", []),
        "more": ("added", []),
        "both": ("changed", ["title", "price"]),
        "price": ("changed", ["price"]),
    }


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_metadata_reload_impact_matches_plain_comparison(spark, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    fields = ["title", "price", "brand", "categories"]

    def smallest(rows):
        order = lambda r: [(r[f] is not None, r[f] if r[f] is not None else 0) for f in fields]
        table = {}
        for row in sorted((r for r in rows if r["asin"] is not None), key=order, reverse=True):
            table[row["asin"]] = row
        return table

    old = smallest(spark.read.parquet(f"{root}/products.parquet").collect())
    new = smallest(ingest.product_dump(spark, root).collect())
    counts = {r["asin"]: r["n"] for r in spark.read.parquet(f"{root}/reviews.parquet").groupBy("asin").agg(F.count("*").alias("n")).collect()}
    expected = []
    for asin in old.keys() | new.keys():
        a, b = old.get(asin), new.get(asin)
        changed = [f for f in fields if a and b and a[f] != b[f]]
        if a and b and not changed:
            continue
        change = "changed" if a and b else "added" if b else "dropped"
        expected.append((asin, change, tuple(changed), a and a["price"], b and b["price"], counts.get(asin, 0)))
    _, rows = spark_rows(ingest.metadata_reload_impact(spark, root))
    assert sorted(rows, key=str) == sorted(expected, key=str) and len(rows) > 5
