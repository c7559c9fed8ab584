"""Clean-table, profiling and exploration jobs against their reference SQL."""

from __future__ import annotations

import pytest

from reviewlens.plans import cleaning, explore

from .oracle import assert_same, duck

CASES = [
    ("enrich_reviews", cleaning.enrich_reviews, cleaning.ENRICH_REVIEWS_SQL),
    ("clean_reviews", cleaning.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    ("column_info", cleaning.column_info, cleaning.COLUMN_INFO_SQL),
    ("missing_percent", cleaning.missing_percent, cleaning.MISSING_PERCENT_SQL),
    ("distinct_counts", cleaning.distinct_counts, cleaning.DISTINCT_COUNTS_SQL),
    ("describe_columns", cleaning.describe_columns, cleaning.DESCRIBE_COLUMNS_SQL),
    ("describe_quartiles", cleaning.describe_quartiles, cleaning.DESCRIBE_QUARTILES_SQL),
    ("distinct_ratings", cleaning.distinct_ratings, cleaning.DISTINCT_RATINGS_SQL),
    ("preview_reviews", cleaning.preview_reviews, cleaning.PREVIEW_REVIEWS_SQL),
    ("review_length_by_rating", explore.review_length_by_rating, explore.REVIEW_LENGTH_BY_RATING_SQL),
    ("normalized_review_length", explore.normalized_review_length, explore.NORMALIZED_REVIEW_LENGTH_SQL),
    ("product_rating_stats", explore.product_rating_stats, explore.PRODUCT_RATING_STATS_SQL),
    ("rating_distribution", explore.rating_distribution, explore.RATING_DISTRIBUTION_SQL),
    ("helpful_distribution", explore.helpful_distribution, explore.HELPFUL_DISTRIBUTION_SQL),
    ("popularity_histogram", explore.popularity_histogram, explore.POPULARITY_HISTOGRAM_SQL),
    ("mean_rating_histogram", explore.mean_rating_histogram, explore.MEAN_RATING_HISTOGRAM_SQL),
    ("rating_vs_popularity", explore.rating_vs_popularity, explore.RATING_VS_POPULARITY_SQL),
    ("reviewer_activity", explore.reviewer_activity, explore.REVIEWER_ACTIVITY_SQL),
    ("monthly_review_trend", explore.monthly_review_trend, explore.MONTHLY_REVIEW_TREND_SQL),
    ("category_rating_stats", explore.category_rating_stats, explore.CATEGORY_RATING_STATS_SQL),
    ("orphan_reviews", explore.orphan_reviews, explore.ORPHAN_REVIEWS_SQL),
    ("key_conflicts", explore.key_conflicts, explore.KEY_CONFLICTS_SQL),
    ("rating_matrix", explore.rating_matrix, explore.RATING_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, job, sql, scale):
    import os

    from .conftest import data_root

    root = os.path.join(data_root(), scale)
    assert_same(job(spark, root), duck(root), sql)


SIMILARITY_CASES = [
    ("product_ratings", explore.product_ratings, explore.PRODUCT_RATINGS_SQL),
    ("similar_products", explore.similar_products, explore.SIMILAR_PRODUCTS_SQL),
    ("co_rating_pairs", explore.co_rating_pairs, explore.CO_RATING_PAIRS_SQL),
    ("product_neighbors", explore.product_neighbors, explore.PRODUCT_NEIGHBORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SIMILARITY_CASES, ids=[c[0] for c in SIMILARITY_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similarity_matches_sql(spark, name, job, sql, scale):
    import os

    from .conftest import data_root

    root = os.path.join(data_root(), scale)
    assert_same(job(spark, root), duck(root), sql)


def test_salted_self_join_equals_plain_join(spark):
    from pyspark.sql import functions as F

    from reviewlens.operators.joins import salted_self_join

    # One hot key holding most rows, plus ordinary keys and a null key.
    rows = [("hot", i) for i in range(300)] + [("k1", 1), ("k1", 2), ("k2", 3), (None, 4)]
    df = spark.createDataFrame(rows, "key string, x int")
    a = df.select("key", F.col("x").alias("xa"))
    b = df.select("key", F.col("x").alias("xb"))
    salted = salted_self_join(a, b, "key", ["xa"], ["xb"], rows_per_task=16)
    plain = a.join(b, "key")
    assert sorted(salted.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_reviewers_within_error(spark, scale):
    import os

    from .conftest import data_root

    root = os.path.join(data_root(), scale)
    est = {r.asin: r.n_reviewers_est for r in explore.approx_distinct_reviewers(spark, root).collect()}
    exact = dict(
        duck(root).execute(
            "SELECT asin, count(DISTINCT reviewerID) FROM reviews WHERE asin IS NOT NULL GROUP BY asin"
        ).fetchall()
    )
    assert set(est) == set(exact)
    close = 0
    for asin, n in exact.items():
        err = abs(est[asin] - n) / max(n, 1)
        assert err <= 0.25
        close += err <= 0.10
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_length_quantiles_within_rank_error(spark, scale):
    import os

    from .conftest import data_root
    from reviewlens.plans.cleaning import CLEAN_ROWS_SQL

    root = os.path.join(data_root(), scale)
    con = duck(root)
    lens = {}
    for rating, rev_len in con.execute(CLEAN_ROWS_SQL + "SELECT rating, rev_len FROM clean").fetchall():
        lens.setdefault(rating, []).append(rev_len)
    got = explore.approx_length_quantiles(spark, root).collect()
    assert {r.rating for r in got} == set(lens)
    for r in got:
        values = sorted(lens[r.rating])
        n = len(values)
        assert r.n_reviews == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            # Some rank of q among the values lies within 0.01 n of p n.
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
