"""Cross-validated tuning and the rating-file job."""

from __future__ import annotations

import os
import random

import pytest
from reviewlens.plans import factorize

from .conftest import data_root

GRID = [{"epochs": e, "lr": lr, "reg": 0.02} for e in (1, 3) for lr in (0.005, 0.01)]


@pytest.fixture(scope="module")
def folds(spark):
    pick = random.Random(2)
    rows = [(f"u{u}", f"i{i}", float(1 + (u + i) % 5), (u * 7 + i) % 3) for u in range(12) for i in range(9) if pick.random() < 0.7]
    return spark.createDataFrame(rows, "user string, item string, rating double, fold int").cache()


def test_rating_files_keep_the_latest_rating_and_the_bad_lines(spark, scratch):
    """Invented lines: a pair rated again, spaces, missing and unreadable times, and bad lines."""
    lines = ["a,u,1.0,50", "a,u,2.0,40", " b , u ,3", "b,u,4,x", "c,u,5,9", "c,u,4,9", "", "d,u", "d,u,four,3"]
    table = spark.createDataFrame([("ratings/part", k, line) for k, line in enumerate(lines)], "source_file string, line_no long, line string")
    table.write.parquet(f"{scratch}/core_rating_lines.parquet")
    held = factorize.rating_file_holdout(spark, scratch, f"{scratch}/bad")
    assert {(r.item, r.user): r.rating for r in held.collect()} == {("a", "u"): 1.0, ("b", "u"): 4.0, ("c", "u"): 4.0}
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/bad").collect()) == ["", "d,u", "d,u,four,3"]


def test_rating_file_models_beat_the_mean(spark):
    grids = {name: [{"epochs": e, "lr": 0.009, "reg": 0.02} for e in (10, 20)] for name in ("svd", "svdpp")}
    rows = {r.model: r for r in factorize.tune_rating_file_models(spark, os.path.join(data_root(), "sf0.01"), grids=grids).collect()}
    assert list(rows) == ["global_mean", "als", "nmf", "coclustering", "svd", "svdpp"]
    mean = rows.pop("global_mean")
    for row in rows.values():
        assert row.test_rmse < mean.test_rmse and row.n_rows <= mean.n_rows
        assert (row.n_epochs is None) == (row.model not in grids) == (row.mean_cv_rmse is None)
