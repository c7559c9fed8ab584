"""Properties of splits, codes and histograms on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.operators import encoding, explore, splits

KEYS = st.lists(
    st.tuples(st.text("AB0123", min_size=1, max_size=4), st.text("xyz9", min_size=1, max_size=3)),
    min_size=1,
    max_size=40,
    unique=True,
)
SETTINGS = dict(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(keys=KEYS, parts=st.integers(1, 5), test_size=st.sampled_from([0.25, 0.33, 0.5]))
def test_holdout_is_exact_disjoint_and_partition_free(spark, keys, parts, test_size):
    df = spark.createDataFrame(keys, "asin string, reviewerID string")
    a = {(r.asin, r.reviewerID): (r.split, r.fold) for r in splits.train_test_split(df, test_size=test_size, k=3).collect()}
    b = {
        (r.asin, r.reviewerID): (r.split, r.fold)
        for r in splits.train_test_split(df.repartition(parts), test_size=test_size, k=3).collect()
    }
    assert a == b
    assert set(a) == set(keys)
    assert sum(1 for s, _ in a.values() if s == "test") == math.ceil(len(keys) * test_size)
    folds = [f for s, f in a.values() if s == "train"]
    if folds:
        sizes = [folds.count(f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


@settings(**SETTINGS)
@given(values=st.lists(st.one_of(st.none(), st.text("abc", min_size=1, max_size=3)), min_size=1, max_size=30))
def test_codes_are_dense_and_one_to_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    coded = encoding.category_codes(df, "v").collect()
    pairs = {(r.v, r.v_code) for r in coded}
    distinct = sorted({v for v in values if v is not None})
    assert {(v, c) for v, c in pairs if v is not None} == {(v, i) for i, v in enumerate(distinct)}
    assert all(c == -1 for v, c in pairs if v is None)


@settings(**SETTINGS)
@given(xs=st.lists(st.floats(1, 5, allow_nan=False), min_size=1, max_size=50), bins=st.integers(1, 30))
def test_histogram_counts_add_up(spark, xs, bins):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    hist = explore.histogram(df, "x", bins).collect()
    assert len(hist) == bins
    assert sum(r.n_products for r in hist) == len(xs)
    assert sorted(r.bin for r in hist) == list(range(bins))
