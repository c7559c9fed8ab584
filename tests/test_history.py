"""Review versions, the account of delivered lines, and what was known before each review."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import history, ingest
from reviewlens.schemas import REVIEW_COLUMNS

from .oracle import assert_same, duck, spark_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_prior_ratings_match_sql(spark, root):
    assert_same(history.prior_rating_features(spark, root), duck(root), history.PRIOR_RATING_FEATURES_SQL)


def test_history_matches_sql_and_ends_in_the_merged_table(spark, root):
    found = history.review_version_history(spark, root)
    assert_same(found, duck(root), history.REVIEW_VERSION_HISTORY_SQL)
    current = found.where("valid_to is null").select(*REVIEW_COLUMNS)
    assert spark_rows(current) == spark_rows(ingest.merge_review_deliveries(spark, root))


def test_every_delivered_line_has_one_outcome(spark, scratch, root):
    rows = history.reconcile_review_load(spark, root, f"{scratch}/faulty").collect()
    lines = {r["source_file"]: r["count"] for r in spark.read.parquet(f"{root}/review_lines.parquet").groupBy("source_file").count().collect()}
    outcomes = ("n_unreadable", "n_no_key", "n_no_product", "n_superseded", "n_stored")
    assert {r["source_file"]: r["n_lines"] for r in rows} == lines
    assert all(sum(r[c] for c in outcomes) == r["n_lines"] for r in rows)
    assert sum(r["n_stored"] for r in rows) == ingest.load_joined_reviews(spark, root).count()
    # The same account kept in plain Python from the parsed rows.
    products = {r["asin"] for r in ingest.product_dump(spark, root).select("asin").collect()}
    parsed = ingest.review_deliveries(spark, root).withColumn("t", F.unix_micros("unixReviewTime")).collect()
    order = lambda r: (-r["t"] if r["t"] is not None else 2**63, [(r[c] is not None, r[c]) for c in REVIEW_COLUMNS[2:]], r["source_file"], r["line_no"])
    best, lost = {}, dict.fromkeys(lines, 0)
    for r in parsed:
        key = r["asin"], r["reviewerID"]
        if None in key or key[0] not in products:
            lost[r["source_file"]] += 1
        elif key not in best or order(r) < order(best[key]):
            best[key] = r
    stored = [r["source_file"] for r in best.values()]
    assert {r["source_file"]: (r["n_stored"], r["n_no_key"] + r["n_no_product"]) for r in rows} == {f: (stored.count(f), lost[f]) for f in lines}
    assert spark.read.parquet(f"{scratch}/faulty").count() == sum(r[c] for r in rows for c in outcomes[:3])
