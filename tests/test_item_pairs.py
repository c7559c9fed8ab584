"""Products that share reviewers, on made-up ratings and compared with a plain count."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from reviewlens.operators import encoding

#: One reviewer rated everything, the others a few products each; some ids are missing.
ROWS = [("all", f"p{i:02}", float(1 + i % 5)) for i in range(30)]
ROWS += [(f"r{u}", f"p{(u * step) % 30:02}", float(1 + (u + step) % 5)) for u in range(1, 30) for step in (1, 3, 4)]
ROWS = sorted({(u, i): (u, i, r) for u, i, r in ROWS}.values())


@pytest.fixture(scope="module")
def matrix(spark):
    missing = [(None, "p01", 3.0), (None, "p02", 3.0), ("all", None, 1.0)]
    return spark.createDataFrame(ROWS + missing, "reviewerID string, asin string, rating double")


def shared_ratings():
    by_user, pairs = defaultdict(dict), defaultdict(list)
    for user, item, rating in ROWS:
        by_user[user][item] = rating
    for rated in by_user.values():
        for a, b in combinations(sorted(rated), 2):
            pairs[a, b].append((rated[a] - rated[b]) ** 2)
    return pairs


def test_codes_sort_like_values_and_lead_back_to_them(spark):
    table = spark.createDataFrame([(v,) for v in ("b", "B", None, "é", "a1", "a", "b")], "id string")
    codes = encoding.ordered_codes(table, "id")
    assert [r["id"] for r in codes.orderBy("code").collect()] == ["B", "a", "a1", "b", "é"]
    for most in (0, 10):
        back = encoding.decode(codes.select("code"), codes, "code", "name", most)
        assert back.columns == ["name"] and {r["name"] for r in back.collect()} == {"B", "a", "a1", "b", "é"}
