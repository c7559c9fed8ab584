"""Text features and classifiers: reference SQL for the exact jobs, laws for the fitted models."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F


def test_text_model_without_words_or_classes(spark, scratch):
    from reviewlens.operators import text_model

    schema = "asin string, reviewerID string, label string, reviewText string"
    rows = [("a", "1", "Good", "bad bad tent"), ("b", "1", "Excellent", "great tent"), ("c", "1", "Excellent", "...")]
    fit = lambda rows: text_model.fit_text_model(spark.createDataFrame(rows, schema), ["the"], scratch)
    fit(rows)
    new = spark.createDataFrame([("x", "1", None, "unseen the"), ("y", "1", None, "bad bad bad"), ("z", "1", None, "great")], schema)
    score = lambda: {
        r.asin: r for r in text_model.score_text(text_model.load_text_model(spark, scratch), new, F.lit(None).cast("string")).collect()
    }
    found = score()
    assert found["x"].score_gap == pytest.approx(math.log(2)) and found["x"].prediction == "Excellent"
    assert found["y"].score_gap < math.log(2) < found["z"].score_gap
    fit(rows[:1])
    assert {r.prediction for r in score().values()} == {"Good"}


def test_tokenizer_examples(spark):
    from reviewlens.functions.columns import tokenize

    stop = ["the", "is", "not", "don't"]
    df = spark.createDataFrame([("The tent is GREAT, don't over-pay!",), ("...",), ("a b\x1cc  \td",)], "t string")
    got = [r[0] for r in df.select(tokenize("t", stop)).collect()]
    assert got == [["tent", "GREAT", "dont", "overpay"], [], ["a", "b", "c", "d"]]
