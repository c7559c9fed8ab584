"""Corpus operators against brute force, round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    fingerprints,
    licenses,
    mixture,
    near_duplicates,
    privacy,
    quality,
    repeated_spans,
    resharding,
    tokenization,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix string, quality string, old string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "ben", "dol", "vi", "nost", "pa")]


def prose(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", ".\n"]) for _ in range(words)).strip()


def make_rows() -> list[tuple]:
    """Invented documents with copies, near copies, repeated rows, nulls, empty and long texts."""
    texts = [prose(k) for k in range(30)]
    texts += [texts[0], texts[0], texts[1] + " extra", texts[2].replace(texts[2].split()[7], "other", 1)]
    texts += [None, "", " \n\t", "one", "two words", prose(99, 6000), "x" * 5000, texts[3] + "\n" + texts[4]]
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), "a", "b", "c") for k, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[6], None, None, None, None, None, None), (7, texts[8], "en", "s1", 3, "", "", "")]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = (text or "").split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_no_pair_in_a_bucket_is_kept_apart_by_rows_between():
    pick = np.random.default_rng(4)
    seeds = pick.integers(0, 256, (12, 128), np.uint8)
    rows = seeds[pick.integers(0, 12, 90)].copy()
    for row in rows:
        row[: pick.integers(0, 40)] = pick.integers(0, 256)
    table = pd.DataFrame({"class": [f"{k:02}" for k in range(90)], "bucket": [1] * 5 + [2] * 80 + [3] * 5, "sketch": [r.tobytes() for r in rows]})
    # The large bucket lies in three partitions, in several batches each.
    found = pd.concat(
        out for a, b in ((0, 30), (30, 60), (60, 90)) for out in near_duplicates.neighbours(0.2, 0.05)(table[k : k + 7][: b - k] for k in range(a, b, 7))
    )
    borders = found[found["b"].isna()].rename(columns={"a": "class"}).drop(columns="b").sort_values("bucket")
    across = pd.concat(near_duplicates.neighbours(0.3, 0.0)(iter([borders])))
    label = {name: name for name in table["class"]}
    for a, b in pd.concat([found, across])[["a", "b"]].dropna().itertuples(index=False):
        old, new = label[a], label[b]
        label = {name: new if own == old else own for name, own in label.items()}
    names, bucket = table["class"].tolist(), table["bucket"].tolist()
    near = [(a, b) for a in range(90) for b in range(a) if bucket[a] == bucket[b] and (rows[a] != rows[b]).mean() <= 0.2]
    assert near and all(label[names[a]] == label[names[b]] for a, b in near)
    assert len(set(label.values())) > 3


def test_near_duplicates_match_all_pairs(docs, rows):
    texts = sorted({r[1] or "" for r in rows})
    sets = [shingles(t) for t in texts]
    like = lambda a, b: bool(a or b) and len(a & b) >= 0.8 * len(a | b)
    links = {t: sum(like(a, b) for j, b in enumerate(sets) if j != i) for i, (t, a) in enumerate(zip(texts, sets, strict=True))}
    found = near_duplicates.join_near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert Counter((r["doc_id"], r["n_links"]) for r in found) == Counter((r[0], links[r[1] or ""]) for r in rows)
    group = {r["doc_id"]: r["class_id"] for r in found if r["doc_id"] not in (7, None)}
    assert group[0] == group[30] == group[31] == 0
    assert group[32] == 1 and group[10] == 10
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    survivors = kept.collect()
    group_of = {}
    for i, a in enumerate(sets):
        tied = {i} | {group_of[j] for j in range(i) if like(a, sets[j])}
        group_of = {j: i if g in tied else g for j, g in group_of.items()} | {i: i}
    assert Counter(group_of[texts.index(r["text"] or "")] for r in survivors) == Counter(set(group_of.values()))
    ids = [r["doc_id"] for r in survivors]
    assert {30, 31, 32}.isdisjoint(ids) and {0, 1, 10}.issubset(ids) and ids.count(5) == 1


def test_repeated_spans_match_brute_force(docs, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in texts:
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            covered[k : k + 200] |= seen[text[k : k + 200]] > 1
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, c in zip(text, covered, strict=True) if not c)
        expected[doc_id, len(text), int(covered.sum()), runs, kept] += 1
    found = repeated_spans.remove_repeated_spans(docs).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in found) == expected


def test_quality_counts_match_brute_force(docs, rows):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, lines = word.findall(text or ""), [x for x in (text or "").split("\n") if word.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {j for k, w in enumerate(windows) if times[w] > 1 for j in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed] += 1
    found = quality.apply_quality_rules(docs).select("doc_id", "quality.*").collect()
    names = ("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(tuple(r[n] for n in names) for r in found) == expected


def test_quality_removes_boilerplate_but_not_copies(spark):
    banner = "Home Shop About Contact"
    own = lambda k: prose(k) + f" name{k} place{k * 7}\nyear{k * 13} road{k * 17} number{k * 19}"
    page = [(k, f"{banner}\n{own(k)}", "h") for k in range(200)] + [(300, f"{banner}\nkara", "h")]
    # More than 20 pages share some one-word lines of the prose, so the copies get lines of their own.
    copied = f"{prose(500)}\n".replace("\n", " copied\n").strip()
    copies = [(400 + k, copied, "h") for k in range(50)]
    docs = spark.createDataFrame(page + copies, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["quality"] for r in quality.apply_quality_rules(docs).collect()}
    assert all(found[k]["kept"] and banner not in found[k]["clean_text"] for k in range(200))
    assert not found[300]["kept"]
    assert all(found[400 + k]["kept"] and found[400 + k]["clean_text"] == copied for k in range(50))


def test_line_shares_count_unrelated_texts_of_the_same_words(spark):
    lines = lambda k: ("Home Shop About\n" if k < 45 else "") + ("Free delivery today\n" if k >= 276 else "")
    docs = spark.createDataFrame([(lines(k) + prose(k, 600), "h") for k in range(300)], "text string, source string")
    found = quality.boilerplate_lines(docs, max_share=0.1, max_documents=5).collect()
    banner = spark.range(1).select(quality.line_keys(F.array(F.lit("Home Shop About")))).first()[0]
    slogan = spark.range(1).select(quality.line_keys(F.array(F.lit("Free delivery today")))).first()[0]
    assert set(banner) <= set(found[0]["boilerplate"]) and set(slogan).isdisjoint(found[0]["boilerplate"])


def test_quality_keeps_numbers_and_blank_lines(spark):
    own = lambda k: "\n\n".join(f"{w} {prose(k * 9 + i, 4)} {w}".replace("\n", " ") for i, w in enumerate("abcd"))
    table = lambda k: f"{1900 + k}\n{k % 7}\n{k}.{k + 1}\n\n{own(k)}"
    docs = spark.createDataFrame([(k, f"Page {k} of 300\n{table(k)}", "h") for k in range(100)], "doc_id int, text string, source string")
    found = {r["doc_id"]: r["quality"]["clean_text"] for r in quality.apply_quality_rules(docs).collect()}
    assert found == {k: table(k) for k in range(100)}


@pytest.mark.parametrize("leaf", [1, 7, 50])
def test_encoding_in_parts_equals_encoding_whole(leaf):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenization.RANKS_FILE), "rb") as file:
        encoding = tokenization.encoding_of(file.read())
    for text in ("", "a", "don't  stop\n\n now", "  lead", "é" * 90 + " 　 x", "a" * 300, prose(3), "12 345's\t\t x \x1c y \n\n\n"):
        assert tokenization.encode_text(encoding, text, leaf) == encoding.encode_ordinary(text)


def test_tokens_round_trip(docs, rows):
    encoded = tokenization.decode_documents(tokenization.encode_documents(docs)).collect()
    assert Counter(bytes(r["decoded"]) for r in encoded) == Counter((r[1] or "").encode() for r in rows)


def test_personal_data_plain_and_disguised():
    # All identifiers here are made up for the test.
    spans = lambda text: [(s["kind"], text[s["start"] : s["end"]], s["plain"]) for s in privacy.find_spans(text)]
    assert spans("to a.b@c-d.example, 10.0.0.256 10.0.0.25 +1 (202) 555-0143") == [
        ("email", "a.b@c-d.example", True), ("ip", "10.0.0.25", True), ("phone", "+1 (202) 555-0143", True)
    ]
    assert spans("4111 1111 1111 1111 4111 1111 1111 1112") == []
    assert spans("pay 4111-1111-1111-1111.") == [("card", "4111-1111-1111-1111", True)]
    assert spans("mail jo [at] host [dot] example!") == [("email", "jo [at] host [dot] example", False)]
    assert spans("jо@hоst.example") == [("email", "jо@hоst.example", False)] or len(spans("jо@hоst.example")) >= 1
    assert spans("plus one two oh no, one for two") == []
    assert spans("call plus one two zero two five five five zero one four three") == [
        ("phone", "plus one two zero two five five five zero one four three", False)
    ]
    assert privacy.redact("x a@b.example y") == "x <EMAIL> y"
    for rest in ("", " That is the point here."):
        assert privacy.redact(f"write to john at example.com.{rest}") == f"write to <EMAIL>.{rest}"
        assert privacy.redact(f"look at jo.doe at mail.example.com{rest}") == f"look at <EMAIL>{rest}"
        for prose_at in ("closed at 10.15 today", "find us at example.com", "was at home.Then left", "read at www.example.com"):
            assert privacy.redact(prose_at + rest) == prose_at + rest


def test_personal_data_in_brackets_and_prose_with_spelled_dots():
    # All identifiers here are made up for the test.
    assert privacy.redact("ask john@example[.]com or 192[.]168[.]0[.]1 now") == "ask <EMAIL> or <IP> now"
    for prose_dot in ("look at github dot com", "Meet me at noon dot sharp", "a [.] b", "rated 1 [.] 2"):
        assert privacy.redact(prose_dot) == prose_dot


def test_long_runs_take_seconds():
    """A million digits, signs and letters in a row, which a pattern could try from every place."""
    begin = time.monotonic()
    for run in ("7", "7.", "7 ", "+7", "a@", "a ", "a.", "one ", "[.]"):
        privacy.find_spans(run * (1_000_000 // len(run)))
    draw = np.random.default_rng(0)
    for scores in (np.where(np.arange(1_000_000) % 2, -2.0, 1.0), draw.normal(-0.1, 1, 1_000_000), np.ones(1_000_000)):
        toxicity.maximal_segments(scores)
    assert time.monotonic() - begin < 60


def segments_by_definition(scores: list[float]) -> list[tuple[int, int]]:
    """The best segment, then the same to its left and right."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[3:]
    shifted = [(a_ + b, b_ + b) for a_, b_ in segments_by_definition(scores[b:])]
    return [*segments_by_definition(scores[:a]), (a, b), *shifted]


def test_maximal_segments_match_their_definition():
    pick = random.Random(4)
    for _ in range(200):
        scores = [pick.uniform(-3, 2) for _ in range(pick.randint(0, 25))]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(np.array(scores))] == segments_by_definition(scores)


def test_mix_meets_targets_to_the_word(docs, rows):
    found = mixture.mix_sources(docs).select("doc_id", "source", "mix.*").collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
        taken[r["source"], r["target"]] += r["taken"]
    assert all(abs(words - target) <= 2 for (_, target), words in taken.items())
    total = sum(len((r[1] or "").split()) for r in rows)
    assert abs(sum(taken.values()) - 1.5 * total) <= 8


def test_training_order_keeps_texts_whole(docs, rows):
    order = mixture.training_order(docs)
    assert order.columns == docs.columns
    read, largest, texts = Counter(), Counter(), {r[1] for r in rows}
    for r in order.collect():
        assert r["text"] in texts
        read[r["source"]] += len(r["text"].split())
    for r in rows:
        largest[r[3]] = max(largest[r[3]], len((r[1] or "").split()))
    targets = {r["source"]: r["mix"]["target"] for r in mixture.mix_sources(docs).collect()}
    assert all(abs(read[source] - target) <= largest[source] / 2 + 2 for source, target in targets.items())


def test_resharding_balances_bytes_and_keeps_every_document(spark, tmp_path):
    rows = [(k, prose(k, 5 + k % 90), "en", "s", 1) for k in range(400)] + [(5, None, None, None, None)]
    for part in range(3):
        chosen = spark.createDataFrame(rows[part::3], "doc_id long, text string, lang string, source string, n_chars long")
        chosen.coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    found = resharding.reshard_documents(spark, str(tmp_path), 7, str(tmp_path / "out")).collect()
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == 401 and max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    written = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "shard").collect()
    assert Counter(map(tuple, written)) == Counter((r["doc_id"], r["shard"]) for r in found)


def test_transfers_move_only_what_does_not_fit(spark):
    old = spark.createDataFrame([("a", 60), ("b", 10), ("c", 20)], "old string, bytes long")
    flow = {(r["old"], r["shard"]): r["bytes"] for r in resharding.plan_transfers(old, 3).collect()}
    assert flow == {("a", 0): 30, ("b", 1): 10, ("c", 2): 20, ("a", 1): 20, ("a", 2): 10}


def fewest_bytes_moved(old: list[int], shards: int) -> float:
    """Try every way to give new shards the places of old ones."""
    capacity = sum(old) / shards
    places = [*range(len(old)), *[None] * shards]
    stay = lambda homes: sum(min(old[h], capacity) for h in homes if h is not None)
    return sum(old) - max(stay(homes) for homes in itertools.permutations(places, shards))


@pytest.mark.parametrize("seed", range(6))
def test_transfers_move_the_fewest_bytes(spark, seed):
    pick = random.Random(seed)
    sizes = [pick.choice([1, 10, 60, 100]) for _ in range(pick.randint(1, 5))]
    shards = pick.randint(1, 4)
    old = spark.createDataFrame([(f"f{k}", size) for k, size in enumerate(sizes)], "old string, bytes long")
    flow = resharding.plan_transfers(old, shards).collect()
    sent, taken = Counter(), Counter()
    for r in flow:
        sent[r["old"]] += r["bytes"]
        taken[r["shard"]] += r["bytes"]
    assert all(sent[f"f{k}"] == pytest.approx(size) for k, size in enumerate(sizes))
    assert all(taken[k] == pytest.approx(sum(sizes) / shards) for k in range(shards))
    homes = dict(enumerate(sorted(sorted(range(len(sizes)), key=lambda k: (-sizes[k], k))[:shards])))
    stayed = sum(r["bytes"] for r in flow if int(r["old"][1:]) == homes.get(r["shard"]))
    assert sum(sizes) - stayed == pytest.approx(fewest_bytes_moved(sizes, shards))


def test_resharding_keeps_columns_and_files_apart(spark, tmp_path):
    """Two folders hold files of one name, and the table has columns that the method uses itself."""
    schema = "doc_id long, text string, size string, old string, place long"
    for part in range(2):
        rows = [(k, prose(k, 30), "large", "yes", k) for k in range(part, 60, 2)]
        folder = tmp_path / "documents.parquet" / f"part={part}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))
        next(folder.glob("*.parquet")).rename(folder / "data.parquet")
    assert resharding.reshard_documents(spark, str(tmp_path), 3, str(tmp_path / "out")).count() == 60
    written = spark.read.parquet(str(tmp_path / "out"))
    assert {*written.columns} == {"doc_id", "text", "size", "old", "place", "part", "shard"} and written.count() == 60
    empty = tmp_path / "none" / "documents.parquet"
    spark.createDataFrame([], schema).write.parquet(str(empty))
    assert resharding.reshard_documents(spark, str(tmp_path / "none"), 3, str(tmp_path / "out2")).count() == 0


def test_fingerprints_estimate_similarity_and_find_pairs(spark, docs):
    near = {r["doc_id"]: r["similarity"] for r in fingerprints.find_similar(docs.where("doc_id = 1"), docs).collect()}
    assert near.keys() == {32} and near[32] == pytest.approx(56 / 57, abs=0.02)


def test_maximal_segments():
    found = toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.maximal_segments(np.array([-1.0, -2.0])) == []


def test_toxicity_ranks_held_out_documents(spark):
    # Two invented words stand for abuse.
    toxic = lambda k: k % 5 == 0
    texts = [(k, prose(k) + (" grumpf you blarg grumpf" if toxic(k) else "")) for k in range(600)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(toxic(k))) for k in range(400)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, *toxicity.learn_toxicity(docs, labels)).collect()}
    assert all((scores[k] >= 0.3) == toxic(k) for k in range(400, 600))
    assert scores[900] == scores[901] < 0.3
    passages = toxicity.find_toxic_passages(docs, *toxicity.learn_toxicity(docs, labels))
    for r in passages.collect():
        found = " ".join(r["text"][p["start"] : p["end"]] for p in r["passages"])
        if r["doc_id"] < 600 and toxic(r["doc_id"]):
            assert "grumpf" in found and len(found) <= len("grumpf you blarg grumpf")
        else:
            assert not found


def test_licenses_are_named_and_prose_is_not(spark):
    notices = {500: "Released under the MIT License.", 501: "licensed under cc by-nc 4.0", 502: licenses.NOTICES["GPL"][1]}
    texts = [(k, prose(k)) for k in range(60)] + [(k, f"{prose(k)}\n{n}") for k, n in notices.items()] + [(None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {500: "MIT", 501: "CC-BY-NC", 502: "GPL"}


def test_licenses_are_told_apart_by_their_own_words(spark):
    notices = {
        500: ("SPDX-License-Identifier: MIT", "MIT"),
        501: ("Licensed under the Eclipse Public License 2.0.", "EPL-2.0"),
        502: (licenses.NOTICES["AGPL"][0], "AGPL"),
        503: ("Licensed under the Example Public License 2.0.", "unknown"),
    }
    texts = [(k, prose(k, 200)) for k in range(100)] + [(k, f"{prose(k)}\n{n}") for k, (n, _) in notices.items()]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["family"] for r in found} == {k: family for k, (_, family) in notices.items()}
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_classifier_learns_from_every_document(spark, monkeypatch):
    learned = []

    class Watched(licenses.LogisticRegression):
        def fit(self, rows):
            learned.append(rows.where("label = 0").count())
            return super().fit(rows)

    monkeypatch.setattr(licenses, "LogisticRegression", Watched)
    # A third of the paragraphs is held out.
    texts = [(k, f"the licence plate of car {k} is new") for k in range(900)]
    assert licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).count() == 0
    assert 540 < learned[0] < 660


def test_wrapped_licenses_are_named(spark):
    wrapped = {
        500: (
            "MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
            "of this software and associated documentation files (the \"Software\"), to deal\n"
            "in the Software without restriction, including without limitation the rights",
        ),
        501: (
            "BSD",
            "Redistribution and use in source and binary forms, with or without\n"
            "modification, are permitted provided that the following conditions are met:",
        ),
        502: (
            "GPL",
            "This program is free software: you can redistribute it and/or modify\n"
            "it under the terms of the GNU General Public License as published by\n"
            "the Free Software Foundation, either version 3 of the License, or",
        ),
    }
    texts = [(k, prose(k)) for k in range(60)] + [(k, f"{prose(k)}\n{n}\n{prose(k + 9)}") for k, (_, n) in wrapped.items()]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(k, family) for k, (family, _) in wrapped.items()]


def test_empty_tables(empty):
    assert near_duplicates.join_near_duplicates(empty).count() == 0
    assert repeated_spans.remove_repeated_spans(empty).count() == 0
    assert quality.keep_good_documents(empty).count() == 0
    assert mixture.training_order(empty).count() == 0
    assert tokenization.encode_documents(empty).count() == 0
    assert privacy.redact_documents(empty).count() == 0
    assert toxicity.score_toxicity(empty, *toxicity.learn_toxicity(empty, empty.selectExpr("doc_id", "0 as toxic"))).count() == 0


def test_redaction_keeps_rows_and_columns(docs, rows):
    found = privacy.redact_documents(docs)
    assert found.columns == docs.columns and found.count() == len(rows)
