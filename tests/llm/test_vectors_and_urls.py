"""Whitening, vector codes and URL filters against brute force, on small invented rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import url_filters, vector_codes, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, code string"


def make_rows(count: int, width: int, seed: int = 0) -> list[tuple]:
    """Invented vectors with repeated rows, ties, nulls and non-finite entries."""
    draw = np.random.default_rng(seed)
    spread = 0.05 * np.arange(1, width + 1)
    rows = [(k, (draw.standard_normal(width) * spread).tolist(), k % 3 or None, "x", "y") for k in range(count)]
    bad = [None, [float("nan")] * width, [None] * width, [float("inf")] + [0.0] * (width - 1), [1.0], []]
    return rows + [rows[3], rows[3], (7, rows[8][1], 1, None, None)] + [(900 + k, v, 1, "", "") for k, v in enumerate(bad)]


def usable(rows: list[tuple], width: int) -> list[tuple]:
    good = lambda v: v is not None and len(v) == width and None not in v and np.isfinite(v).all()
    return [r for r in rows if good(r[1])]


def test_whitening_matches_eigenvectors(spark):
    width = 12
    rows = make_rows(60, width)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = whitening.fit_whitening(table, components=5)
    x = np.floor(np.array([r[1] for r in usable(rows, width)], np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors_ = np.linalg.eigh(centred.T @ centred / n)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    assert (model.count, model.sums.tolist()) == (n, sums.tolist())
    np.testing.assert_allclose(model.variances, values[:5], rtol=1e-10)
    np.testing.assert_allclose(np.abs((model.components * vectors_[:, :5]).sum(axis=0)), 1, atol=1e-12)
    assert model.total == pytest.approx(values.sum())
    assert whitening.identity_error(table, model) < 1e-10
    found = whitening.whiten(table, model)
    assert found.columns == [*table.columns, "deviation"]
    expected = sorted(((n * row - sums) ** 2).sum() for row in x)
    assert sorted(r["deviation"] for r in found.collect()) == expected


def test_whitening_of_few_directions(spark):
    """Equal rows, equal variances and a single row: as many components as directions."""
    corners = [[a, b, 0.5] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    table = spark.createDataFrame([(k, v) for k, v in enumerate(corners)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table)
    np.testing.assert_allclose(model.variances, [1024.0**2] * 2)
    assert whitening.identity_error(table, model) < 1e-9
    for few in (table.limit(1), table.limit(0), table.limit(1).union(table.limit(1))):
        model = whitening.fit_whitening(few)
        assert model.components.shape[1] == 0 and model.count == few.count()
        assert [r["whitened"] for r in whitening.whiten(few, model).collect()] == [[]] * model.count


def test_bidiagonalisation_stops_when_nothing_is_missed():
    draw = np.random.default_rng(1)
    matrix = draw.standard_normal((400, 60)) * 0.3 ** np.arange(60)
    passes = []

    def multiply(left, short):
        passes.append(1)
        image = matrix @ left
        return image @ image, (matrix @ short).T @ image, matrix.T @ image

    squares, right = whitening.bidiagonalise(multiply, 60, 4, (matrix**2).sum())
    expected = np.linalg.svd(matrix)
    np.testing.assert_allclose(squares[:4], expected[1][:4] ** 2, rtol=1e-10)
    np.testing.assert_allclose(np.abs((right[:, :4] * expected[2][:4].T).sum(axis=0)), 1, atol=1e-10)
    assert len(passes) < 60


def test_products_of_large_integers_are_exact():
    draw = random.Random(5)
    for top in (3, 1 << 20, 1 << 28):
        a = [[draw.randint(-top, top) for _ in range(9)] for _ in range(6)]
        b = [[draw.randint(-top, top) for _ in range(4)] for _ in range(9)]
        expected = [[sum(a[i][k] * b[k][j] for k in range(9)) for j in range(4)] for i in range(6)]
        assert vector_codes.exact_products(np.array(a), np.array(b)).tolist() == expected


def codes_by_hand(rows: list[list[int]], first: list[list[int]], parts: int, rounds: int):
    size = -(-len(rows[0]) // parts)
    cut = lambda row: [(row + [0] * size * parts)[k * size : (k + 1) * size] for k in range(parts)]
    books = [list(entries) for entries in zip(*map(cut, first), strict=True)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda piece, book: min((apart(piece, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for row in rows:
            for part, piece in enumerate(cut(row)):
                members[part][nearest(piece, books[part])[1]].append(piece)
        for part, groups in enumerate(members):
            for k, group in enumerate(groups):
                if group:
                    books[part][k] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    found = [[nearest(piece, books[part]) for part, piece in enumerate(cut(row))] for row in rows]
    return sorted(("".join(f"{k:02x}" for _, k in row), sum(e for e, _ in row)) for row in found)


@pytest.mark.parametrize(("width", "parts", "count"), [(12, 4, 60), (7, 3, 40), (12, 4, 5)])
def test_codes_match_plain_rounds(spark, width, parts, count):
    rows = make_rows(count, width, seed=width) if count > 8 else make_rows(9, width)[:count]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    books, found_width = vector_codes.fit_codebooks(table, "embedding", F.col("vec_id"), parts, 8, 4)
    scaled = [
        (r[0], np.float32(r[1]).tolist(), [int(v) for v in np.floor(np.float32(r[1]).astype(float) * 4096)])
        for r in usable(rows, width)
    ]
    first = [ints for _, _, ints in sorted(scaled)[:8]]
    found = vector_codes.encode_vectors(table, "embedding", books, found_width)
    expected = codes_by_hand([ints for _, _, ints in scaled], first, parts, 4)
    assert sorted((r["code"], r["error"]) for r in found.collect()) == expected
    assert set(found.columns) == {*table.columns, "error"}


def test_codes_without_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    books, width = vector_codes.fit_codebooks(table, "embedding", F.col("vec_id"))
    assert width == 0 and vectors.usual_width(table, "embedding") == 0
    assert vector_codes.encode_vectors(table, "embedding", books, width).count() == 0


URLS = [  # invented addresses, with odd ones
    ("HTTP://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/"),
    ("http://example.net/de", "example.net", "/de", "net/"),
    ("http://net?x", "net", "", None),
    ("see http://b.org/fr/://c", "b.org", "/fr/://c", "org/fr/"),
    ("x://ample.com/de/#y", "ample.com", "/de/", None),
    ("x://www.example.com/de/#y", "www.example.com", "/de/", "example.com/de/"),
    ("ftp://h\u00c4.com:80", "h\u00c4.com:80", "", None),
    ("no host", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_hosts_paths_and_listed_rules(spark):
    table = spark.createDataFrame([(u, "old", "old") for u, *_ in URLS], "url string, host string, verdict string")
    found = {r["url"]: r for r in url_filters.filter_urls(table).collect()}
    verdicts = {rule.name: rule.verdict for rule in url_filters.LISTED}
    for url, host, path, rule in URLS:
        row = found[url]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        if rule:
            assert row["verdict"] == verdicts[rule]
    assert url_filters.filter_urls(table.limit(0)).count() == 0


def test_mined_rules_block_what_the_list_nearly_always_blocks(spark):
    """Invented pages of a shop that is blocked under one domain and turns up under another."""
    urls = [f"http://pill-shop.net/buy/{k}" for k in range(40)] + ["http://pill-shop.biz/buy/1"] * 2
    urls += [f"http://news{k}.biz/read/{k}" for k in range(30)] + [f"http://news{k}.net/read/{k}" for k in range(5)]
    found = url_filters.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string").repartition(3)).collect()
    assert len(found) == len(urls)
    blocked = {r["host"] for r in found if r["rule"] is None and r["verdict"] == "block"}
    assert blocked == {"pill-shop.biz"}


def test_mined_rules_match_plain_counts(spark):
    pick = random.Random(3)
    sets = [(sorted(pick.sample("abcde", pick.randint(0, 4))), pick.choice(["block", "allow", None])) for _ in range(80)]
    sets = [(t, "block" if "a" in t and "b" in t else v) for t, v in sets]
    table = spark.createDataFrame(sets, "tokens array<string>, verdict string")
    found = {
        (tuple(r["tokens"]), r["verdict"]): r["confidence"]
        for r in url_filters.mine_rules(table, support=0.05, confidence=0.6).collect()
    }
    sure = {}
    for mask in range(1, 32):
        needed = {c for k, c in enumerate("abcde") if mask >> k & 1}
        holders = [v for t, v in sets if needed <= set(t)]
        for verdict in ("allow", "block"):
            n = holders.count(verdict)
            if n >= 0.05 * len(sets) and n >= 0.6 * len(holders):
                sure[frozenset(needed), verdict] = n / len(holders)
    minimal = {
        (tuple(sorted(t)), v): c for (t, v), c in sure.items() if not any(o < t and w == v and d >= c for (o, w), d in sure.items())
    }
    assert found == pytest.approx(minimal)


def test_rules_combine_all_tokens_of_long_urls(spark):
    names = "abcdefghijkl"
    sets = [(list(names), "block")] * 5 + [([c], "allow") for c in names for _ in range(6 if c in "kl" else 3)]
    sets += [([f"p{k:02}" for k in range(40)], "block")] * 10
    table = spark.createDataFrame(sets, "tokens array<string>, verdict string")
    found = {tuple(r["tokens"]) for r in url_filters.mine_rules(table, support=0.05, confidence=0.8).collect()}
    assert found == {(a, b) for a in names for b in names if a < b} | {("p39",)}
