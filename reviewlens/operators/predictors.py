"""Rating predictors built from joins, aggregations and windows.

All predictors take training ratings ``(user, item, rating)`` and pairs to
score ``(user, item, ...)`` and return the pairs with a ``prediction`` clipped
to [1, 5].  Every pair gets a prediction: unknown users or items fall back as
each model defines.

Neighbourhood models need ratings that share a user or an item.  Those pairs
are generated only for the users or items being scored and reduced at once by
aggregation or a per-group top-k limit.  Raters of a product that very many rated
are paired only where they share another one; users with very many ratings are split
over many tasks (``salted_self_join``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .encoding import ordered_codes
from .joins import salted_self_join

LOW, HIGH = 1.0, 5.0


def clip(c, low: float = LOW, high: float = HIGH):
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def global_mean(train: DataFrame) -> float:
    return float(train.agg(F.avg("rating")).first()[0])


# --------------------------------------------------------------------------- baseline


def baseline_biases(train: DataFrame, epochs: int = 10, reg_u: float = 15.0, reg_i: float = 10.0):
    """Fit user and item biases by alternating regularised updates.

    Each epoch sets ``b_i = sum(r - mu - b_u) / (reg_i + n_i)`` for every item, then
    ``b_u = sum(r - mu - b_i) / (reg_u + n_u)`` for every user.  Each step is one
    join and one grouped sum; the bias tables are checkpointed every epoch so the
    plan does not grow with the number of epochs.  Returns (mu, user biases, item biases).
    """
    mu = global_mean(train)
    res = cut_lineage(train.select("user", "item", (F.col("rating") - F.lit(mu)).alias("res")))
    bu = None
    bi = None
    for _ in range(epochs):
        x = res if bu is None else res.join(bu, "user", "left")
        dev = F.col("res") - (F.lit(0.0) if bu is None else F.coalesce(F.col("bu"), F.lit(0.0)))
        bi = cut_lineage(
            x.groupBy("item").agg((F.sum(dev) / (F.lit(reg_i) + F.count(F.lit(1)))).alias("bi"))
        )
        y = res.join(bi, "item", "left")
        bu = cut_lineage(
            y.groupBy("user").agg(
                (F.sum(F.col("res") - F.coalesce(F.col("bi"), F.lit(0.0))) / (F.lit(reg_u) + F.count(F.lit(1)))).alias("bu")
            )
        )
    return mu, bu, bi


def with_baseline(pairs: DataFrame, mu: float, bu: DataFrame, bi: DataFrame, name: str = "baseline") -> DataFrame:
    """Add ``name`` = mu + b_u + b_i (missing biases 0), unclipped."""
    out = pairs.join(bu, "user", "left").join(bi, "item", "left")
    return out.withColumn(
        name, F.lit(mu) + F.coalesce(F.col("bu"), F.lit(0.0)) + F.coalesce(F.col("bi"), F.lit(0.0))
    ).drop("bu", "bi")


def baseline_predict(train: DataFrame, pairs: DataFrame, epochs: int = 10, reg_u: float = 15.0, reg_i: float = 10.0) -> DataFrame:
    mu, bu, bi = baseline_biases(train, epochs, reg_u, reg_i)
    out = with_baseline(pairs, mu, bu, bi, "prediction")
    return out.withColumn("prediction", clip(F.col("prediction")))


# --------------------------------------------------------------------------- normal


def normal_predict(train: DataFrame, pairs: DataFrame, seed: int = 0) -> DataFrame:
    """A repeatable draw from N(mu, sigma^2) per pair (Box-Muller on two key hashes)."""
    from ..functions.columns import TWO_TO_32, md5_prefix

    stats = train.agg(F.avg("rating").alias("mu"), F.stddev_pop("rating").alias("sigma")).first()
    mu, sigma = float(stats["mu"]), float(stats["sigma"] or 0.0)

    def uniform(tag: str):
        s = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), F.col("user"), F.col("item"))
        return (md5_prefix(s) + F.lit(0.5)) / F.lit(TWO_TO_32)

    z = F.sqrt(F.lit(-2.0) * F.log(uniform("r7a"))) * F.cos(F.lit(2.0 * math.pi) * uniform("r7b"))
    return pairs.withColumn("prediction", clip(F.lit(mu) + F.lit(sigma) * z))


# --------------------------------------------------------------------------- neighbourhoods


def busy_items(train: DataFrame, busy: int | None = None) -> DataFrame:
    """Items with more than ``busy`` training ratings (default: the root of the number of
    ratings), so there are fewer of them than that root."""
    limit = math.isqrt(train.count()) if busy is None else busy
    return train.groupBy("item").count().where(F.col("count") > limit).select("item")


def neighbours(targets: DataFrame, usual: DataFrame, busy: DataFrame) -> DataFrame:
    """``u``, ``item`` and ``v``: who rated the item of each target (u, item) and shares an item with u.

    ``usual`` and ``busy`` are the training ratings of items with few and with many
    raters.  The raters of a usual item are all listed, so some of them may share nothing.
    Those of a busy item are reached through the items that u rated, never paired with all
    of its targets."""
    rated = lambda rows, user: rows.select(F.col("user").alias(user), F.col("item").alias("shared")).distinct()
    raters = busy.select(F.col("user").alias("v"), "item").distinct()
    wanted = targets.join(busy.select("item").distinct(), "item", "left_semi")
    near = targets.join(usual.select(F.col("user").alias("v"), "item").distinct(), "item")
    met = rated(usual, "u").join(wanted, "u", "left_semi").join(rated(usual, "v").join(raters, "v", "left_semi"), "shared")
    through_usual = wanted.join(met.select("u", "v").distinct(), "u").join(raters, ["v", "item"], "left_semi")
    both = rated(busy, "v").join(raters, "v")
    through_busy = wanted.join(rated(busy, "u"), "u").join(both, ["item", "shared"])
    columns = ["u", "item", "v"]
    far = through_usual.select(columns).unionByName(through_busy.select(columns)).distinct()
    return near.select(columns).unionByName(far).where(F.col("u") != F.col("v"))


def user_similarity(pairs: DataFrame, usual: DataFrame, busy: DataFrame) -> DataFrame:
    """``sim(u, v) = 1 / (1 + mean squared difference)`` over items both rated, for the
    distinct ``pairs`` (u, v) that share at least one.

    Raters of a usual item are paired through it, those of a busy one only where the pair
    is asked for."""
    side = lambda rows, user, rating: rows.select(F.col("user").alias(user), "item", F.col("rating").alias(rating))
    users = pairs.select("u").distinct()
    met = side(usual, "u", "ru").join(users, "u", "left_semi").join(side(usual, "v", "rv"), "item").where(F.col("u") != F.col("v"))
    asked = pairs.join(side(busy, "u", "ru"), "u").join(side(busy, "v", "rv"), ["v", "item"])
    difference = F.pow(F.col("ru") - F.col("rv"), 2).alias("difference")
    shared = met.select("u", "v", difference).unionByName(asked.select("u", "v", difference))
    return shared.groupBy("u", "v").agg((F.lit(1.0) / (F.lit(1.0) + F.avg("difference"))).alias("sim"))


def neighbour_ratings(train: DataFrame, pairs: DataFrame, k: int = 40, busy: int | None = None) -> DataFrame:
    """For each pair (u, i): the k users v != u who rated i with the highest sim(u, v)
    (ties to the smaller user id), with sim and their rating r_vi.

    Pairing all raters of an item grows with the square of their number.  That is done for
    usual items only (``busy_items``)."""
    targets = pairs.select(F.col("user").alias("u"), "item").distinct()
    many = F.broadcast(busy_items(train, busy))
    usual, often = train.join(many, "item", "left_anti"), cut_lineage(train.join(many, "item", "left_semi"))
    usual = cut_lineage(usual)
    found = cut_lineage(neighbours(targets, usual, often))
    sims = user_similarity(found.select("u", "v").distinct(), usual, often)
    raters = train.select(F.col("user").alias("v"), "item", F.col("rating").alias("rv"))
    cand = found.join(sims, ["u", "v"]).join(raters, ["v", "item"])
    # Similarities are compared at 12 decimals so that ties do not hinge on the last bits.
    w = Window.partitionBy("u", "item").orderBy(F.round("sim", 12).desc(), F.col("v").asc())
    return cand.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def _knn(train: DataFrame, pairs: DataFrame, k: int, busy: int | None, centre: str, biases=None):
    """Shared neighbourhood step.  ``centre`` is none, means or baseline."""
    mu = global_mean(train)
    nb = neighbour_ratings(train, pairs, k, busy)
    if centre == "means":
        means = train.groupBy("user").agg(F.avg("rating").alias("m"))
        nb = nb.join(means.select(F.col("user").alias("v"), F.col("m").alias("mv")), "v", "left")
        dev = F.col("rv") - F.col("mv")
    elif centre == "baseline":
        _, bu, bi = biases
        nb = nb.join(bu.select(F.col("user").alias("v"), F.col("bu").alias("bv")), "v", "left").join(
            bi.select("item", F.col("bi").alias("bi_")), "item", "left"
        )
        dev = F.col("rv") - (F.lit(mu) + F.coalesce(F.col("bv"), F.lit(0.0)) + F.coalesce(F.col("bi_"), F.lit(0.0)))
    else:
        dev = F.col("rv")
    agg = nb.groupBy(F.col("u").alias("user"), "item").agg(
        (F.sum(F.col("sim") * dev) / F.sum("sim")).alias("__nb"), F.count(F.lit(1)).alias("__k")
    )
    return mu, agg


def knn_basic_predict(train: DataFrame, pairs: DataFrame, k: int = 40, busy: int | None = None) -> DataFrame:
    """Similarity-weighted mean of the k most similar raters' ratings; mu otherwise."""
    mu, agg = _knn(train, pairs, k, busy, "none")
    out = pairs.join(agg, ["user", "item"], "left")
    return out.withColumn("prediction", clip(F.coalesce(F.col("__nb"), F.lit(mu)))).drop("__nb", "__k")


def knn_with_means_predict(train: DataFrame, pairs: DataFrame, k: int = 40, busy: int | None = None) -> DataFrame:
    """User mean plus the neighbours' weighted deviations from their means."""
    mu, agg = _knn(train, pairs, k, busy, "means")
    means = train.groupBy("user").agg(F.avg("rating").alias("__mu_u"))
    known_items = train.select("item").distinct().withColumn("__known_i", F.lit(True))
    out = pairs.join(agg, ["user", "item"], "left").join(means, "user", "left").join(known_items, "item", "left")
    pred = (
        F.when(F.col("__mu_u").isNull() | F.col("__known_i").isNull(), F.lit(mu))
        .when(F.col("__nb").isNull(), F.col("__mu_u"))
        .otherwise(F.col("__mu_u") + F.col("__nb"))
    )
    return out.withColumn("prediction", clip(pred)).drop("__nb", "__k", "__mu_u", "__known_i")


def knn_baseline_predict(train: DataFrame, pairs: DataFrame, k: int = 40, busy: int | None = None) -> DataFrame:
    """Baseline estimate plus the neighbours' weighted residuals from theirs."""
    biases = baseline_biases(train)
    mu, agg = _knn(train, pairs, k, busy, "baseline", biases)
    _, bu, bi = biases
    out = with_baseline(pairs.join(agg, ["user", "item"], "left"), mu, bu, bi, "__b")
    pred = F.col("__b") + F.coalesce(F.col("__nb"), F.lit(0.0))
    return out.withColumn("prediction", clip(pred)).drop("__nb", "__k", "__b")


# --------------------------------------------------------------------------- slope one


def slope_one_predict(train: DataFrame, pairs: DataFrame, rows_per_task: int = 1000) -> DataFrame:
    """User mean plus the mean deviation of the target item from the user's other items.

    Deviations are summed once for both directions of a pair of items, which differ in
    their sign only.  There are far more pairs than ratings, so ids are short codes in them."""
    mu = global_mean(train)
    items, users = ordered_codes(train, "item"), ordered_codes(train, "user")
    user_codes = users.withColumnRenamed("code", "u")
    coded = cut_lineage(train.join(items, "item").join(user_codes, "user").select("u", "code", "rating"))
    a = coded.select("u", F.col("code").alias("i"), F.col("rating").alias("ri"))
    b = coded.select("u", F.col("code").alias("j"), F.col("rating").alias("rj"))
    dev = (
        salted_self_join(a, b, "u", ["i"], ["j"], rows_per_task)
        .where(F.col("i") < F.col("j"))
        .groupBy("i", "j")
        .agg(F.avg(F.col("ri") - F.col("rj")).alias("dev"))
    )
    targets = pairs.select("user", "item").distinct().join(items, "item").join(user_codes, "user").select("u", F.col("code").alias("target"))
    rated = coded.select("u", F.col("code").alias("other"))
    sign = F.when(F.col("target") < F.col("other"), 1.0).otherwise(-1.0)
    per_pair = (
        salted_self_join(targets, rated, "u", ["target"], ["other"], rows_per_task)
        .select("u", "target", F.least("target", "other").alias("i"), F.greatest("target", "other").alias("j"), sign.alias("sign"))
        .join(dev, ["i", "j"], "inner")
        .groupBy("u", "target")
        .agg(F.avg(F.col("sign") * F.col("dev")).alias("__dev"))
    )
    per_pair = per_pair.join(user_codes, "u").join(items.withColumnRenamed("code", "target"), "target").select("user", "item", "__dev")
    means = train.groupBy("user").agg(F.avg("rating").alias("__mu_u"))
    known_items = train.select("item").distinct().withColumn("__known_i", F.lit(True))
    out = pairs.join(per_pair, ["user", "item"], "left").join(means, "user", "left").join(known_items, "item", "left")
    pred = (
        F.when(F.col("__mu_u").isNull() | F.col("__known_i").isNull(), F.lit(mu))
        .when(F.col("__dev").isNull(), F.col("__mu_u"))
        .otherwise(F.col("__mu_u") + F.col("__dev"))
    )
    return out.withColumn("prediction", clip(pred)).drop("__dev", "__mu_u", "__known_i")
