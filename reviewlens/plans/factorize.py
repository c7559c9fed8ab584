"""Matrix-factorisation jobs: ALS fits, recommendations, tuning and model comparison."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import TWO_TO_32, md5_prefix
from ..operators import factorization as fz
from ..operators import metrics, predictors, splits, tuning
from ..session import cut_lineage, free_unused, work_dir
from ..sources.ratings import asin_rating_quarantine, int_rating_quarantine, parse_asin_ratings, parse_int_ratings
from ..sources.tables import load
from . import base
from .recommend import RATING_KEYS, rating_holdout, train_and_test

ALS_DEFAULTS = dict(rank=5, max_iter=10, reg=0.01, seed=1)


def als_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Clean ratings split 80/20 by seeded key hash (seed 1)."""
    r = base.ratings(spark, root)
    held = cut_lineage(splits.random_split(r, ("item", "user"), (0.8, 0.2), seed=1))
    train = held.where(F.col("split") == "train").select("user", "item", "rating")
    test = held.where(F.col("split") == "test").select("user", "item", "rating")
    return train, test


def als_fit_predict(spark: SparkSession, root: str) -> DataFrame:
    """Non-negative explicit ALS (rank 5, 10 iterations, reg 0.01) scored on the test
    pairs whose user and item occur in training."""
    train, test = als_split(spark, root)
    fit = fz.als_fit(train, **ALS_DEFAULTS)
    return fz.als_predict(fit, test).select("user", "item", "rating", "prediction")


def als_recommend_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    train, _ = als_split(spark, root)
    return fz.als_recommend_items(fz.als_fit(train, **ALS_DEFAULTS), n)


def als_recommend_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    train, _ = als_split(spark, root)
    return fz.als_recommend_users(fz.als_fit(train, **ALS_DEFAULTS), n)


def als_recommend_from_table(spark: SparkSession, root: str, n: int = 10, target: str | None = None) -> DataFrame:
    """The whole recommender job on the keyed joined table.

    Keyed joined rows with a rating get ids coded by frequency and are split 80/20
    (seed 1); ALS is fitted on the training rows; the validation RMSE (with the number
    of pairs scored) and the top reviewers per product are written beside the
    returned top products per reviewer, which carry raw ids and product titles.
    """
    target = target or work_dir(spark, "als_recommendations")
    rated = base.keyed(spark, root).where(F.col("overall").isNotNull() & ~F.isnan("overall")).select(
        F.col("reviewerID").alias("user"), F.col("asin").alias("item"), F.col("overall").alias("rating")
    )
    held = cut_lineage(splits.random_split(rated, ("item", "user"), (0.8, 0.2), seed=1))
    train = held.where(F.col("split") == "train").select("user", "item", "rating")
    test = held.where(F.col("split") == "test").select("user", "item", "rating")
    fit = fz.als_fit(train, **ALS_DEFAULTS, counted=held)
    metrics.rmse(fz.als_predict(fit, test)).write.mode("overwrite").parquet(f"{target}/validation_rmse")
    fz.als_recommend_users(fit, n).select(
        F.col("item").alias("asin"), "rank", F.col("user").alias("reviewerID"), "score"
    ).write.mode("overwrite").parquet(f"{target}/reviewers_per_product")
    titles = base.products(spark, root).where(F.col("title").isNotNull()).groupBy("asin").agg(F.min("title").alias("title"))
    recs = fz.als_recommend_items(fit, n).select(F.col("user").alias("reviewerID"), "rank", F.col("item").alias("asin"), "score")
    return recs.join(titles, "asin", "left").select("reviewerID", "rank", "asin", "title", "score")


ALS_GRID = [(rank, reg, it) for rank in (5, 10, 15) for reg in (0.01, 0.02, 0.04) for it in (10, 20, 30)]


def als_grid_search(
    spark: SparkSession, root: str, grid=None, target: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Fit ALS over the rank x reg x iterations grid on the integer rating files and
    mark the point with the lowest validation RMSE.  Bad lines are quarantined and
    the chosen model's recommendations are written beside the scores.  Up to
    ``parallelism`` grid points are fitted at once as concurrent Spark jobs."""
    grid = grid or ALS_GRID
    target = target or work_dir(spark, "als_grid")
    lines = load(spark, root, "rating_lines")
    int_rating_quarantine(lines).write.mode("overwrite").parquet(f"{target}/quarantine")
    ratings = parse_int_ratings(lines)
    h = md5_prefix(F.concat_ws("|", F.lit("1"), F.col("source_file"), F.col("line_no").cast("string"))) / F.lit(TWO_TO_32)
    held = cut_lineage(
        ratings.withColumn("split", F.when(h >= 0.8, F.lit("validation")).otherwise(F.lit("train"))).select(
            F.col("user").cast("string").alias("user"), F.col("item").cast("string").alias("item"), "rating", "split"
        )
    )
    train = held.where(F.col("split") == "train").select("user", "item", "rating")
    valid = held.where(F.col("split") == "validation").select("user", "item", "rating")
    train, valid = cut_lineage(train), cut_lineage(valid)

    def score(point):
        idx, (rank, reg, it) = point
        fit = fz.als_fit(train, rank=rank, max_iter=it, reg=reg, seed=1)
        r, n = metrics.rmse_value(fz.als_predict(fit, valid))
        return (idx, rank, reg, it, r, n), fit

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(score, enumerate(grid)))
    rows = [row for row, _ in results]
    best = None
    for (idx, _, _, _, r, _), fit in results:
        if r is not None and (best is None or r < best[0]):
            best = (r, idx, fit)
    scores = spark.createDataFrame(rows, "grid_index int, rank int, reg double, max_iter int, val_rmse double, n_scored bigint")
    chosen = best[1] if best else -1
    if best:
        fit = best[2]
        fz.als_recommend_items(fit, 10).write.mode("overwrite").parquet(f"{target}/items_per_user")
        fz.als_recommend_users(fit, 10).write.mode("overwrite").parquet(f"{target}/users_per_item")
    return scores.withColumn("chosen", F.col("grid_index") == F.lit(chosen))


def _holdout_job(model):
    def job(spark: SparkSession, root: str) -> DataFrame:
        train, test = train_and_test(spark, root)
        return model(train, test).select("user", "item", "rating", "prediction")

    job.__doc__ = f"Test-row predictions of ``{model.__name__}`` on the shared holdout."
    return job


svd_predict = _holdout_job(fz.svd_predict)
svdpp_predict = _holdout_job(fz.svdpp_predict)
nmf_predict = _holdout_job(fz.nmf_predict)
coclustering_predict = _holdout_job(fz.coclustering_predict)

RECOMMENDERS = {
    "baseline": predictors.baseline_predict,
    "normal": predictors.normal_predict,
    "knn_basic": predictors.knn_basic_predict,
    "knn_with_means": predictors.knn_with_means_predict,
    "knn_baseline": predictors.knn_baseline_predict,
    "slope_one": predictors.slope_one_predict,
    "svd": fz.svd_predict,
    "svdpp": fz.svdpp_predict,
    "nmf": fz.nmf_predict,
    "coclustering": fz.coclustering_predict,
}


def compare_recommenders(spark: SparkSession, root: str, models=None, parallelism: int = 4) -> DataFrame:
    """RMSE of every rating predictor on the one shared holdout; up to
    ``parallelism`` models are fitted at once as concurrent Spark jobs."""
    models = models or RECOMMENDERS
    train, test = train_and_test(spark, root)
    train, test = cut_lineage(train), cut_lineage(test)

    def score(item):
        name, model = item
        r, n = metrics.rmse_value(model(train, test))
        # What one model left on disk must not add up with the others'.
        free_unused(spark)
        return (name, r, n)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(score, models.items()))
    return spark.createDataFrame(rows, "model string, rmse double, n_rows bigint")


SGD_GRID = [
    {"epochs": epochs, "lr": lr, "reg": reg}
    for epochs in (10, 15, 20)
    for lr in (0.003, 0.007, 0.009)
    for reg in (0.02, 0.04, 0.06)
]


def svd_grid_search_cv(spark: SparkSession, root: str) -> DataFrame:
    """Tune SVD over epochs x lr x reg by three-fold cross-validation on the training
    rows, refit the best on all training rows and score it on the test rows."""
    held = rating_holdout(spark, root)
    train = held.where(F.col("split") == "train")
    test = held.where(F.col("split") == "test").select("user", "item", "rating")
    found = tuning.grid_search_cv(train, fz.svd_predict, SGD_GRID)
    refitted = fz.svd_predict(train.select("user", "item", "rating"), test, **SGD_GRID[found.best])
    test_rmse, _ = metrics.rmse_value(refitted)
    rows = [
        (n, p["epochs"], p["lr"], p["reg"], score, n == found.best, test_rmse if n == found.best else None)
        for n, (p, score) in enumerate(zip(SGD_GRID, found.scores, strict=True))
    ]
    return spark.createDataFrame(
        rows, "grid_index int, n_epochs int, lr_all double, reg_all double, mean_cv_rmse double, chosen boolean, test_rmse double"
    )


def rating_file_holdout(spark: SparkSession, root: str, quarantine: str) -> DataFrame:
    """Item-first rating lines as ratings with ``split`` and training ``fold``; bad lines go to ``quarantine``.

    A pair rated again keeps its latest rating; without a readable time a line is oldest,
    and on equal times the later line counts."""
    lines = load(spark, root, "core_rating_lines")
    asin_rating_quarantine(lines, prefix=None).write.mode("overwrite").parquet(quarantine)
    latest = F.max_by("rating", F.struct("time", "source_file", "line_no")).alias("rating")
    ratings = parse_asin_ratings(lines, prefix=None, with_time=True).groupBy("item", "user").agg(latest)
    return cut_lineage(splits.train_test_split(ratings, RATING_KEYS, 0.25, 0, k=3))


def mean_predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """The training mean for every pair: what a model must beat."""
    return pairs.withColumn("prediction", F.lit(predictors.global_mean(train)))


def als_rating_predict(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """ALS scores of the pairs whose user and item occur in training."""
    return fz.als_predict(fz.als_fit(train, **ALS_DEFAULTS), pairs)


RATING_FILE_MODELS = {
    "global_mean": mean_predict,
    "als": als_rating_predict,
    "nmf": fz.nmf_predict,
    "coclustering": fz.coclustering_predict,
    "svd": fz.svd_predict,
    "svdpp": fz.svdpp_predict,
}


def tune_rating_file_models(
    spark: SparkSession, root: str, models=None, grids=None, quarantine: str | None = None, parallelism: int = 4
) -> DataFrame:
    """The whole rating-file job: read, split, tune, refit, and compare on the test rows.

    ``models`` maps names to predictors, ``grids`` the names of those to tune to their
    settings (default: SVD and SVD++ over epochs x lr x reg).  Test rows take no part in
    any choice.  Up to ``parallelism`` models are worked on at once."""
    models = models or RATING_FILE_MODELS
    grids = {"svd": SGD_GRID, "svdpp": SGD_GRID} if grids is None else grids
    held = rating_file_holdout(spark, root, quarantine or work_dir(spark, "rating_quarantine"))
    folds = held.where(F.col("split") == "train")
    train = folds.select("user", "item", "rating")
    test = held.where(F.col("split") == "test").select("user", "item", "rating")

    def judge(item):
        name, model = item
        found = tuning.grid_search_cv(folds, model, grids[name]) if name in grids else None
        setting = found.grid[found.best] if found else {}
        error, n = metrics.rmse_value(model(train, test, **setting))
        return name, setting.get("epochs"), setting.get("lr"), setting.get("reg"), found and found.scores[found.best], error, n

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(judge, models.items()))
    return spark.createDataFrame(
        rows, "model string, n_epochs int, lr_all double, reg_all double, mean_cv_rmse double, test_rmse double, n_rows bigint"
    )
