"""Splits, codes and exact rating predictors against their reference SQL."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import recommend

from .conftest import data_root
from .oracle import assert_same, duck

CASES = [
    ("random_split", recommend.random_split, recommend.RANDOM_SPLIT_SQL),
    ("train_test_split", recommend.train_test_split, recommend.TRAIN_TEST_SPLIT_SQL),
    ("kfold_assign", recommend.kfold_assign, recommend.KFOLD_ASSIGN_SQL),
    ("frequency_codes", recommend.frequency_codes, recommend.FREQUENCY_CODES_SQL),
    ("baseline_predict", recommend.baseline_predict, recommend.BASELINE_PREDICT_SQL),
    ("prediction_rmse", recommend.prediction_rmse, recommend.PREDICTION_RMSE_SQL),
    ("top_n_per_user", recommend.top_n_per_user, recommend.TOP_N_PER_USER_SQL),
    ("normal_predict", recommend.normal_predict, recommend.NORMAL_PREDICT_SQL),
    ("knn_basic_predict", recommend.knn_basic_predict, recommend.KNN_BASIC_PREDICT_SQL),
    ("knn_with_means_predict", recommend.knn_with_means_predict, recommend.KNN_WITH_MEANS_PREDICT_SQL),
    ("knn_baseline_predict", recommend.knn_baseline_predict, recommend.KNN_BASELINE_PREDICT_SQL),
    ("slope_one_predict", recommend.slope_one_predict, recommend.SLOPE_ONE_PREDICT_SQL),
    ("cross_validate_baseline", recommend.cross_validate_baseline, recommend.CROSS_VALIDATE_BASELINE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommend_matches_sql(spark, name, job, sql, scale):
    root = os.path.join(data_root(), scale)
    assert_same(job(spark, root), duck(root), sql)
