"""Rating-prediction jobs on the clean review table.

Ratings are the clean rows with user = reviewerID and item = asin.  The shared
holdout takes the first quarter of rows in seeded hash order as test rows
(seed 0); the training rows are numbered in the same order into three folds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding, metrics, predictors, splits
from ..session import cut_lineage
from . import base
from .cleaning import CLEAN_ROWS_SQL

RATING_KEYS = ("item", "user")  # hashed as seed|asin|reviewerID


def rating_holdout(spark: SparkSession, root: str, test_size: float = 0.25, seed: int = 0, k: int = 3) -> DataFrame:
    """Clean ratings with ``split`` (test/train) and the training ``fold``."""
    r = base.ratings(spark, root)
    return cut_lineage(splits.train_test_split(r, RATING_KEYS, test_size, seed, k))


def train_and_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    held = rating_holdout(spark, root)
    train = held.where(F.col("split") == "train").select("user", "item", "rating")
    test = held.where(F.col("split") == "test").select("user", "item", "rating")
    return train, test


def _predict_job(model: Callable[[DataFrame, DataFrame], DataFrame]):
    def job(spark: SparkSession, root: str) -> DataFrame:
        train, test = train_and_test(spark, root)
        return model(train, test).select("user", "item", "rating", "prediction")

    job.__doc__ = f"Test-row predictions of ``{model.__name__}`` on the shared holdout."
    return job


baseline_predict = _predict_job(predictors.baseline_predict)
normal_predict = _predict_job(predictors.normal_predict)
knn_basic_predict = _predict_job(predictors.knn_basic_predict)
knn_with_means_predict = _predict_job(predictors.knn_with_means_predict)
knn_baseline_predict = _predict_job(predictors.knn_baseline_predict)
slope_one_predict = _predict_job(predictors.slope_one_predict)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 80/20 split of the clean rows by seeded key hash (seed 1)."""
    clean = base.clean(spark, root).select("asin", "reviewerID")
    return splits.random_split(clean, ("asin", "reviewerID"), (0.8, 0.2), seed=1)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact-size holdout of the clean rows: 25% test with seed 0."""
    clean = base.clean(spark, root).select("asin", "reviewerID")
    return splits.train_test_split(clean, ("asin", "reviewerID"), 0.25, 0).select("asin", "reviewerID", "split")


def kfold_assign(spark: SparkSession, root: str) -> DataFrame:
    """Three folds of the training rows of the seed-0 holdout."""
    held = rating_holdout(spark, root)
    return held.where(F.col("split") == "train").select(
        F.col("item").alias("asin"), F.col("user").alias("reviewerID"), "fold"
    )


def frequency_codes(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered codes of reviewer and product ids in the clean rows."""
    clean = base.clean(spark, root).select("reviewerID", "asin")
    out = None
    for col in ("reviewerID", "asin"):
        t = encoding.frequency_table(clean, col).select(F.lit(col).alias("column"), "value", "n_rows", "code")
        out = t if out is None else out.unionByName(t)
    return out


def prediction_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the baseline predictor on the test rows."""
    return metrics.rmse(baseline_predict(spark, root))


def top_n_per_user(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each user's top ``n`` test items by baseline prediction (compared at 9 decimals)."""
    preds = baseline_predict(spark, root)
    return metrics.top_n(preds, "user", "prediction", "item", n, digits=9).select("user", "rank", "item", "prediction")


def cross_validate(train: DataFrame, predictor, k: int = 3) -> DataFrame:
    """RMSE per fold of ``predictor`` fitted on the other folds, then the mean (fold -1).
    ``train`` carries a ``fold`` column."""
    rows = []
    for f in range(k):
        fit = train.where(F.col("fold") != f).select("user", "item", "rating")
        held = train.where(F.col("fold") == f).select("user", "item", "rating")
        r, n = metrics.rmse_value(predictor(fit, held))
        rows.append((f, r, n))
    spark = train.sparkSession
    mean = sum(r for _, r, _ in rows) / k
    total = sum(n for _, _, n in rows)
    return spark.createDataFrame(rows + [(-1, mean, total)], "fold int, rmse double, n_rows bigint")


def cross_validate_baseline(spark: SparkSession, root: str) -> DataFrame:
    held = rating_holdout(spark, root)
    train = held.where(F.col("split") == "train")
    return cross_validate(train, predictors.baseline_predict)


# ------------------------------------------------------------------ reference SQL

_HASH = "('0x' || substr(md5({seed} || '|' || asin || '|' || reviewerID), 1, 8))::BIGINT"

# Clean ratings with the seed-0 holdout and the training folds.
RATING_HOLDOUT_SQL = (
    CLEAN_ROWS_SQL
    + """,
hashed AS (SELECT reviewerID AS "user", asin AS item, rating, """
    + _HASH.format(seed="'0'")
    + """ AS h FROM clean),
ranked AS (SELECT *, row_number() OVER (ORDER BY h, item, "user") - 1 AS rn, count(*) OVER () AS n FROM hashed),
held AS (SELECT *, CASE WHEN rn < ceil(n * 0.25) THEN 'test' ELSE 'train' END AS split,
                CASE WHEN rn >= ceil(n * 0.25) THEN CAST((rn - ceil(n * 0.25)) % 3 AS INTEGER) END AS fold
         FROM ranked),
train AS (SELECT "user", item, rating, fold FROM held WHERE split = 'train'),
test AS (SELECT "user", item, rating FROM held WHERE split = 'test'),
mu AS (SELECT avg(rating) AS mu FROM train)
"""
)

RANDOM_SPLIT_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT asin, reviewerID, CASE WHEN "
    + _HASH.format(seed="'1'")
    + " / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM clean"
)

TRAIN_TEST_SPLIT_SQL = RATING_HOLDOUT_SQL + 'SELECT item AS asin, "user" AS reviewerID, split FROM held'

KFOLD_ASSIGN_SQL = RATING_HOLDOUT_SQL + 'SELECT item AS asin, "user" AS reviewerID, fold FROM train'

FREQUENCY_CODES_SQL = (
    CLEAN_ROWS_SQL
    + """,
c AS (SELECT 'reviewerID' AS "column", reviewerID AS value, count(*) AS n_rows FROM clean GROUP BY reviewerID
      UNION ALL SELECT 'asin', asin, count(*) FROM clean GROUP BY asin)
SELECT "column", value, n_rows,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS code
FROM c"""
)


def baseline_epochs_sql(source: str = "train", epochs: int = 10, reg_u: int = 15, reg_i: int = 10, suffix: str = "") -> str:
    """CTEs ``i<e>``/``u<e>`` of the alternating bias fit over ``source``, unrolled."""
    parts = [f'u0{suffix} AS (SELECT DISTINCT "user", 0.0 AS bu FROM {source})']
    for e in range(1, epochs + 1):
        parts.append(
            f"""i{e}{suffix} AS (SELECT t.item, sum(t.rating - (SELECT avg(rating) FROM {source}) - coalesce(u.bu, 0))
                       / ({reg_i} + count(*)) AS bi
             FROM {source} t LEFT JOIN u{e - 1}{suffix} u USING ("user") GROUP BY t.item)"""
        )
        parts.append(
            f"""u{e}{suffix} AS (SELECT t."user", sum(t.rating - (SELECT avg(rating) FROM {source}) - coalesce(i.bi, 0))
                       / ({reg_u} + count(*)) AS bu
             FROM {source} t LEFT JOIN i{e}{suffix} i USING (item) GROUP BY t."user")"""
        )
    return ",\n".join(parts)


BASELINE_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + ",\n"
    + baseline_epochs_sql()
    + """
SELECT t."user", t.item, t.rating,
       least(greatest((SELECT mu FROM mu) + coalesce(u.bu, 0) + coalesce(i.bi, 0), 1), 5) AS prediction
FROM test t LEFT JOIN u10 u USING ("user") LEFT JOIN i10 i USING (item)"""
)

PREDICTION_RMSE_SQL = (
    "WITH p AS (" + BASELINE_PREDICT_SQL + ")\nSELECT sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_rows FROM p"
)

TOP_N_PER_USER_SQL = (
    "WITH p AS (" + BASELINE_PREDICT_SQL + """)
SELECT "user", rank, item, prediction FROM (
  SELECT "user", item, prediction,
         CAST(row_number() OVER (PARTITION BY "user" ORDER BY round(prediction, 9) DESC, item) AS INTEGER) AS rank
  FROM p) WHERE rank <= 10"""
)

NORMAL_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + """,
sd AS (SELECT stddev_pop(rating) AS sigma FROM train),
u AS (SELECT "user", item, rating,
             (('0x' || substr(md5('0|r7a|' || "user" || '|' || item), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u1,
             (('0x' || substr(md5('0|r7b|' || "user" || '|' || item), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u2
      FROM test)
SELECT "user", item, rating,
       least(greatest((SELECT mu FROM mu) + (SELECT sigma FROM sd) * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2), 1), 5)
         AS prediction
FROM u"""
)

_NEIGHBOURS_SQL = """,
sims AS (SELECT a."user" AS u, b."user" AS v, 1.0 / (1.0 + avg((a.rating - b.rating) ^ 2)) AS sim
         FROM train a JOIN train b ON a.item = b.item AND a."user" <> b."user"
         WHERE a."user" IN (SELECT "user" FROM test) GROUP BY 1, 2),
cand AS (SELECT t."user" AS u, t.item, r."user" AS v, r.rating AS rv, s.sim,
                row_number() OVER (PARTITION BY t."user", t.item ORDER BY round(s.sim, 12) DESC, r."user") AS rk
         FROM test t JOIN train r ON r.item = t.item AND r."user" <> t."user"
         JOIN sims s ON s.u = t."user" AND s.v = r."user"),
umean AS (SELECT "user", avg(rating) AS m FROM train GROUP BY "user"),
items AS (SELECT DISTINCT item FROM train)
"""

KNN_BASIC_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + _NEIGHBOURS_SQL
    + """, nb AS (SELECT u, item, sum(sim * rv) / sum(sim) AS p FROM cand WHERE rk <= 40 GROUP BY u, item)
SELECT t."user", t.item, t.rating, least(greatest(coalesce(nb.p, (SELECT mu FROM mu)), 1), 5) AS prediction
FROM test t LEFT JOIN nb ON nb.u = t."user" AND nb.item = t.item"""
)

KNN_WITH_MEANS_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + _NEIGHBOURS_SQL
    + """, nb AS (SELECT c.u, c.item, sum(c.sim * (c.rv - m.m)) / sum(c.sim) AS p
               FROM cand c JOIN umean m ON m."user" = c.v WHERE rk <= 40 GROUP BY c.u, c.item)
SELECT t."user", t.item, t.rating,
       least(greatest(CASE WHEN um.m IS NULL OR t.item NOT IN (SELECT item FROM items) THEN (SELECT mu FROM mu)
                           WHEN nb.p IS NULL THEN um.m ELSE um.m + nb.p END, 1), 5) AS prediction
FROM test t LEFT JOIN nb ON nb.u = t."user" AND nb.item = t.item LEFT JOIN umean um ON um."user" = t."user\""""
)

KNN_BASELINE_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + _NEIGHBOURS_SQL
    + ",\n"
    + baseline_epochs_sql()
    + """, nb AS (SELECT c.u, c.item,
                      sum(c.sim * (c.rv - ((SELECT mu FROM mu) + coalesce(bu.bu, 0) + coalesce(bi.bi, 0)))) / sum(c.sim) AS p
               FROM cand c LEFT JOIN u10 bu ON bu."user" = c.v LEFT JOIN i10 bi ON bi.item = c.item
               WHERE rk <= 40 GROUP BY c.u, c.item)
SELECT t."user", t.item, t.rating,
       least(greatest((SELECT mu FROM mu) + coalesce(u.bu, 0) + coalesce(i.bi, 0) + coalesce(nb.p, 0), 1), 5)
         AS prediction
FROM test t LEFT JOIN nb ON nb.u = t."user" AND nb.item = t.item
     LEFT JOIN u10 u ON u."user" = t."user" LEFT JOIN i10 i ON i.item = t.item"""
)

SLOPE_ONE_PREDICT_SQL = (
    RATING_HOLDOUT_SQL
    + """,
umean AS (SELECT "user", avg(rating) AS m FROM train GROUP BY "user"),
items AS (SELECT DISTINCT item FROM train),
dev AS (SELECT a.item AS i, b.item AS j, avg(a.rating - b.rating) AS d
        FROM train a JOIN train b ON a."user" = b."user" AND a.item <> b.item
        WHERE a.item IN (SELECT item FROM test) GROUP BY 1, 2),
pd AS (SELECT t."user", t.item, avg(dev.d) AS d
       FROM test t JOIN train r ON r."user" = t."user" JOIN dev ON dev.i = t.item AND dev.j = r.item
       GROUP BY t."user", t.item)
SELECT t."user", t.item, t.rating,
       least(greatest(CASE WHEN um.m IS NULL OR t.item NOT IN (SELECT item FROM items) THEN (SELECT mu FROM mu)
                           WHEN pd.d IS NULL THEN um.m ELSE um.m + pd.d END, 1), 5) AS prediction
FROM test t LEFT JOIN pd ON pd."user" = t."user" AND pd.item = t.item LEFT JOIN umean um ON um."user" = t."user\""""
)

CROSS_VALIDATE_BASELINE_SQL = (
    RATING_HOLDOUT_SQL
    + ",\n"
    + ",\n".join(
        f"fit{f} AS (SELECT \"user\", item, rating FROM train WHERE fold <> {f}),\n"
        + baseline_epochs_sql(f"fit{f}", suffix=f"_{f}")
        + f""",
p{f} AS (SELECT t.rating,
               least(greatest((SELECT avg(rating) FROM fit{f}) + coalesce(u.bu, 0) + coalesce(i.bi, 0), 1), 5) AS prediction
        FROM train t LEFT JOIN u10_{f} u USING ("user") LEFT JOIN i10_{f} i USING (item) WHERE t.fold = {f}),
r{f} AS (SELECT {f} AS fold, sqrt(avg((rating - prediction) ^ 2)) AS rmse, count(*) AS n_rows FROM p{f})"""
        for f in range(3)
    )
    + """,
folds AS (SELECT * FROM r0 UNION ALL SELECT * FROM r1 UNION ALL SELECT * FROM r2)
SELECT CAST(fold AS INTEGER) AS fold, rmse, n_rows FROM folds
UNION ALL SELECT -1, avg(rmse), sum(n_rows)::BIGINT FROM folds"""
)
