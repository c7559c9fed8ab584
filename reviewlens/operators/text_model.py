"""A naive Bayes text model that is fitted once, stored, and applied to later reviews.

The stored model is a folder with one row per term (inverse document frequency and summed
weight per class), one row of totals and the stop words, all as Parquet.  Scoring needs
nothing else, so the training tables may have changed or gone since.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import tokenize
from ..session import cut_lineage
from .text import DOC, bag_of_words, idf_table, tfidf_weights


@dataclass
class TextModel:
    terms: DataFrame  # term, idf, excellent, good
    prior_gap: float  # log-odds of Excellent before any word is read
    norm_gap: float  # what every term's log-odds lose for the sizes of the classes
    alpha: float
    stop_words: list[str]


def fit_text_model(labeled: DataFrame, stop_words: Sequence[str], folder: str, alpha: float = 1.0) -> None:
    """Fit on all of ``labeled`` (asin, reviewerID, label, reviewText) and store the model in ``folder``."""
    spark = labeled.sparkSession
    rows = cut_lineage(labeled.select(*DOC, "label", tokenize("reviewText", stop_words).alias("tokens")))
    counts = cut_lineage(bag_of_words(rows))
    n_class = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    idf = idf_table(counts, sum(n_class.values()))
    of_class = lambda label: F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0.0))
    sums = (
        tfidf_weights(counts, idf)
        .join(rows.select(*DOC, "label"), DOC)
        .groupBy("term")
        .agg(of_class("Excellent").alias("excellent"), of_class("Good").alias("good"))
    )
    idf.join(sums, "term").write.mode("overwrite").parquet(f"{folder}/terms")
    spark.read.parquet(f"{folder}/terms").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum("excellent"), F.lit(0.0)).alias("excellent"),
        F.coalesce(F.sum("good"), F.lit(0.0)).alias("good"),
        F.lit(n_class.get("Excellent", 0)).alias("n_excellent"),
        F.lit(n_class.get("Good", 0)).alias("n_good"),
        F.lit(float(alpha)).alias("alpha"),
    ).write.mode("overwrite").parquet(f"{folder}/totals")
    spark.createDataFrame([(w,) for w in stop_words], "word string").write.mode("overwrite").parquet(f"{folder}/stop_words")


def load_text_model(spark: SparkSession, folder: str) -> TextModel:
    """Read a stored model.  A class without training rows is never predicted."""
    t = spark.read.parquet(f"{folder}/totals").first()
    odds = lambda a, b: math.log(a / b) if a and b else math.inf if a else -math.inf if b else 0.0
    smoothed = t["alpha"] * t["n_terms"]
    return TextModel(
        spark.read.parquet(f"{folder}/terms"),
        odds(t["n_excellent"], t["n_good"]),
        odds(t["excellent"] + smoothed, t["good"] + smoothed),
        t["alpha"],
        [r["word"] for r in spark.read.parquet(f"{folder}/stop_words").collect()],
    )


def score_text(model: TextModel, reviews: DataFrame, label: Column) -> DataFrame:
    """``(asin, reviewerID, label, prediction, score_gap)`` of each review by its ``reviewText``.

    ``score_gap`` is the log-odds of Excellent against Good: those of the classes plus the
    weighted ones of the review's known terms.  A review without any keeps the classes' odds."""
    words = F.explode_outer(tokenize("reviewText", model.stop_words)).alias("term")
    counts = reviews.select(*DOC, label.alias("label"), words).groupBy(*DOC, "label", "term").agg(F.count(F.lit(1)).alias("n"))
    raw = F.col("n") * F.col("idf")
    gap = F.log((F.col("excellent") + model.alpha) / (F.col("good") + model.alpha)) - model.norm_gap
    weighted = F.try_divide(F.sum(raw * gap), F.sqrt(F.sum(raw * raw)))
    scored = (
        counts.join(model.terms, "term", "left")
        .groupBy(*DOC, "label")
        .agg((F.lit(model.prior_gap) + F.coalesce(weighted, F.lit(0.0))).alias("score_gap"))
    )
    prediction = F.when(F.col("score_gap") >= 0, "Excellent").otherwise("Good")
    return scored.select(*DOC, "label", prediction.alias("prediction"), "score_gap")
