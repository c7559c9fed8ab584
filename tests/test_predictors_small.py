"""Rating predictors on a small hand-made rating table with values worked out by hand."""

from __future__ import annotations

import pytest

from reviewlens.operators import predictors

# Made-up ratings: four users, five items, 14 ratings with mean 3.
RATINGS = {
    "u1": {"A": 5, "B": 4, "C": 1, "D": 3},
    "u2": {"A": 3, "B": 3, "C": 2, "D": 3},
    "u3": {"A": 1, "B": 1, "C": 5},
    "u4": {"A": 4, "C": 2, "E": 5},
}


@pytest.fixture(scope="module")
def train(spark):
    rows = [(u, i, float(r)) for u, items in RATINGS.items() for i, r in items.items()]
    return spark.createDataFrame(rows, "user string, item string, rating double")


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame([("u4", "B", 0.0), ("u9", "B", 0.0)], "user string, item string, rating double")


def _pred(df, user="u4", item="B"):
    return [r.prediction for r in df.collect() if r.user == user and r.item == item][0]


def test_baseline(train, pairs):
    out = predictors.baseline_predict(train, pairs)
    assert _pred(out) == pytest.approx(3.035484, abs=1e-6)
    assert _pred(out, "u9") == pytest.approx(2.929830, abs=1e-6)


def test_knn_basic(train, pairs):
    assert _pred(predictors.knn_basic_predict(train, pairs)) == pytest.approx(3.236842, abs=1e-6)


def test_knn_with_means(train, pairs):
    assert _pred(predictors.knn_with_means_predict(train, pairs)) == pytest.approx(3.989035, abs=1e-6)


def test_knn_baseline(train, pairs):
    assert _pred(predictors.knn_baseline_predict(train, pairs)) == pytest.approx(3.350511, abs=1e-6)


def test_slope_one(train, pairs):
    assert _pred(predictors.slope_one_predict(train, pairs)) == pytest.approx(3.5, abs=1e-9)


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up ratings of one product by all users and of others by a few each."""
    rows = [(f"u{u:03}", "hot", float(1 + u % 5)) for u in range(0, 120, 2)]
    rows += [(f"u{u:03}", f"i{(u * step) % 40:02}", float(1 + (u * step) % 4)) for u in range(120) for step in (1, 7)]
    return spark.createDataFrame(sorted(set(rows)), "user string, item string, rating double").dropDuplicates(["user", "item"])


def most_similar(ratings, user, item, k):
    """The neighbours of one pair, found by comparing the user with everyone."""
    mine, found = ratings.get(user, {}), []
    for other, theirs in ratings.items():
        shared = mine.keys() & theirs.keys()
        if other != user and item in theirs and shared:
            far = sum((mine[i] - theirs[i]) ** 2 for i in shared) / len(shared)
            found.append((-round(1 / (1 + far), 12), other))
    return {other for _, other in sorted(found)[:k]}


@pytest.mark.parametrize("busy", [None, 0, 3, 1000])
def test_neighbours_are_the_same_however_many_items_are_busy(spark, crowded, busy):
    ratings = {}
    for r in crowded.collect():
        ratings.setdefault(r.user, {})[r.item] = r.rating
    wanted = [(f"u{u:03}", item) for u in range(1, 120, 6) for item in ("hot", "i05", "none")]
    targets = spark.createDataFrame(wanted, "user string, item string")
    got = {}
    for r in predictors.neighbour_ratings(crowded, targets, 4, busy).collect():
        got.setdefault((r.u, r["item"]), set()).add(r.v)
    assert got == {(u, i): near for u, i in wanted if (near := most_similar(ratings, u, i, 4))}


def test_raters_of_a_busy_item_are_not_all_paired(spark):
    # Made-up ratings: 400 users rated one product, and each of 200 others shares an item with one of them.
    rows = [(f"a{u}", "hot", 4.0) for u in range(400)] + [(f"{side}{u}", f"i{u}", 3.0) for u in range(200) for side in "ab"]
    train = spark.createDataFrame(rows, "user string, item string, rating double")
    targets = spark.createDataFrame([(f"b{u}", "hot") for u in range(200)], "u string, item string")
    many = predictors.busy_items(train)
    assert [r["item"] for r in many.collect()] == ["hot"]
    found = predictors.neighbours(targets, train.join(many, "item", "left_anti"), train.join(many, "item", "left_semi"))
    assert {(r.u, r.v) for r in found.collect()} == {(f"b{u}", f"a{u}") for u in range(200)} and found.count() == 200


def test_knn_baseline_with_busy_items_only(train, pairs):
    assert _pred(predictors.knn_baseline_predict(train, pairs, busy=0)) == pytest.approx(3.350511, abs=1e-6)


def test_knn_with_means_with_busy_items_only(train, pairs):
    assert _pred(predictors.knn_with_means_predict(train, pairs, busy=0)) == pytest.approx(3.989035, abs=1e-6)


def test_slope_one_with_split_users(spark, crowded):
    """Deviations in both directions, whatever the order of ids and however users are split."""
    ratings = {}
    for r in crowded.collect():
        ratings.setdefault(r.user, {})[r.item] = r.rating

    def expected(user, item):
        mine, parts = ratings[user], []
        for other in mine.keys() - {item}:
            both = [r[item] - r[other] for r in ratings.values() if item in r and other in r]
            parts += [sum(both) / len(both)] if both else []
        mean = sum(mine.values()) / len(mine)
        return min(5.0, max(1.0, mean + (sum(parts) / len(parts) if parts else 0.0)))

    wanted = [(f"u{u:03}", item) for u in range(1, 120, 6) for item in ("hot", "i05", "i38")]
    pairs = spark.createDataFrame(wanted, "user string, item string")
    for size in (1, 1000):
        got = {(r.user, r["item"]): r.prediction for r in predictors.slope_one_predict(crowded, pairs, size).collect()}
        assert got == pytest.approx({pair: expected(*pair) for pair in wanted}, abs=1e-9)
