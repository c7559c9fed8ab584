"""Fitted recommenders: the laws their results must obey."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from reviewlens.plans import factorize, recommend

from .conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def holdout(spark):
    train, test = recommend.train_and_test(spark, ROOT)
    return train.cache(), test.cache()


def planted(spark, seed=3):
    """Dense ratings with planted user and item levels: r = a_u + b_i (+ noise)."""
    import random

    rnd = random.Random(seed)
    rows = []
    for u in range(60):
        for i in range(40):
            if rnd.random() < 0.8:
                r = 1.0 + (u % 3) + (i % 3) + rnd.choice([-0.5, 0.0, 0.0, 0.5])
                rows.append((f"u{u:03d}", f"i{i:03d}", min(5.0, max(1.0, r)), rnd.random() < 0.2))
    df = spark.createDataFrame(rows, "user string, item string, rating double, test boolean")
    return df.where("not test").drop("test"), df.where("test").drop("test")


def test_als_grid_search_laws(spark):
    grid = [(5, 0.04, 10), (15, 0.04, 10), (5, 0.01, 10)]
    scores = factorize.als_grid_search(spark, ROOT, grid=grid).collect()
    assert [r.grid_index for r in sorted(scores, key=lambda r: r.grid_index)] == [0, 1, 2]
    assert len({r.n_scored for r in scores}) == 1
    chosen = [r for r in scores if r.chosen]
    assert len(chosen) == 1
    best = min(scores, key=lambda r: (r.val_rmse, r.grid_index))
    assert chosen[0].grid_index == best.grid_index


def test_recommend_from_table_uses_raw_ids_and_titles(spark):
    from reviewlens.plans import base

    recs = factorize.als_recommend_from_table(spark, ROOT).collect()
    assert recs
    reviewers = {r.reviewerID for r in base.reviews(spark, ROOT).select("reviewerID").distinct().collect()}
    titles = {
        r.asin: r.t
        for r in base.products(spark, ROOT).where("title is not null").groupBy("asin").agg(F.min("title").alias("t")).collect()
    }
    by_user = {}
    for r in recs:
        assert r.reviewerID in reviewers
        assert r.title == titles.get(r.asin)
        by_user.setdefault(r.reviewerID, []).append((r.rank, r.score))
    for ranked in by_user.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        scores = [s for _, s in ranked]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_compared_models_give_up_their_disk_one_by_one(spark, monkeypatch):
    rows = [(f"u{u}", f"i{(u * k) % 7}", float(1 + (u + k) % 5)) for u in range(20) for k in (1, 2, 3)]
    ratings = spark.createDataFrame(rows, "user string, item string, rating double").dropDuplicates(["user", "item"])
    freed = []
    monkeypatch.setattr(factorize, "train_and_test", lambda *_: (ratings, ratings))
    monkeypatch.setattr(factorize, "free_unused", freed.append)
    models = {name: factorize.RECOMMENDERS[name] for name in ("baseline", "normal")}
    found = factorize.compare_recommenders(spark, "", models).collect()
    assert {r["model"]: r["n_rows"] for r in found} == dict.fromkeys(models, ratings.count())
    assert len(freed) == 2
