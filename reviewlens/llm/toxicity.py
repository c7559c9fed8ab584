"""Toxic passages, found as maximum-scoring segments of a text.

Each word scores the log-odds of standing in a toxic document.  Word counts are
smoothed by a Dirichlet prior whose mean comes from the word's stem, and the stem's
by the share of toxic words at large, so rare and unseen words borrow from their
relatives.  A linear-time scan finds every segment whose score no extension or
trimming improves.  Scores of the best segments of clean texts follow an
extreme-value distribution, which turns a segment's score and the length of its text
into evidence; the evidence of a document is calibrated to a probability.

The model is learnt from at most ``LABELLED`` labelled documents and has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import BREAK, runs, slices, token_hashes

#: Labelled documents used at most; a quarter of them calibrate, the others count words.
LABELLED = 40_000
#: Words and stems are counted in 2 ** BITS cells each.
BITS = 20
#: Weight of the priors of a stem and of a word, in documents.
STEM_PRIOR = 4.0
WORD_PRIOR = 4.0
#: What each word costs a segment, so that segments end where toxic words do.
COST = 0.7
EULER = 0.5772156649
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    scores: np.ndarray  # of each word cell, given its stem's: see word_scores
    stems: np.ndarray
    rate: float  # of the extreme-value distribution
    log_size: float
    weights: np.ndarray  # of the calibration


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and score of all maximal scoring segments.

    Keeps a list of candidate segments with the running total before and after each;
    a new positive score is joined to the last candidate that began lower and ended
    lower.  Each candidate knows the last earlier one that began lower, so the search
    passes over no candidate twice.  Scores that are not positive only shift the total,
    so they are skipped.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    places = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []
    for k, before, after in zip(places.tolist(), totals[places].tolist(), totals[places + 1].tolist(), strict=True):
        start, left = k, before
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                break
            start, _, left, _, lower = found[j]
            del found[j:]
            j = lower
        found.append((start, k + 1, left, after, j))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word and stem cells of all tokens of a slice, and where each text's begin."""
    words, stems, bounds = token_hashes(data, offsets)
    shift = np.uint64(64 - BITS)
    return (words >> shift).astype(np.int64), (stems >> shift).astype(np.int64), bounds


def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each word (from 0) and stem (from 2 ** BITS)."""
    counts = np.zeros((2, 2 << BITS), np.int32)
    for batch in batches:
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        row = 0
        for data, offsets in slices(batch["text"]):
            words, stems, bounds = cells(data, offsets)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                counts[int(toxic[row]), np.unique(words[a:b])] += 1
                counts[int(toxic[row]), np.unique(stems[a:b]) + (1 << BITS)] += 1
                row += 1
    used = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(used, len(used) // 100_000 + 1):
        yield pa.record_batch([pa.array(part), pa.array(counts[1, part]), pa.array(counts[0, part])], ["cell", "toxic", "clean"])


def log_odds(share: np.ndarray, base: float) -> np.ndarray:
    return (np.log(share / (1 - share)) - np.log(base / (1 - base))).astype(np.float32)


def learn_counts(counts: pd.DataFrame, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Toxic and clean counts of words, and the share of toxic documents that each stem expects."""
    table = np.zeros((2, 2 << BITS), np.float32)
    table[0, counts["cell"]], table[1, counts["cell"]] = counts["toxic"], counts["clean"]
    words, stems = table[:, : 1 << BITS], table[:, 1 << BITS :]
    expected = (stems[0] + STEM_PRIOR * base) / (stems.sum(axis=0) + STEM_PRIOR)
    return words, expected


def token_scores(model: ToxicityModel, words: np.ndarray, stems: np.ndarray, base: float) -> np.ndarray:
    toxic, clean = model.scores[:, words]
    share = (toxic + WORD_PRIOR * model.stems[stems]) / (toxic + clean + WORD_PRIOR)
    return log_odds(share, base) - COST


def best_and_evidence(texts: pa.Array, model: ToxicityModel, base: float) -> Iterator[tuple[float, int, float]]:
    """Of each text: the score of its best segment, its length, and the evidence of all its segments."""
    for data, offsets in slices(texts):
        words, stems, bounds = cells(data, offsets)
        scores = token_scores(model, words, stems, base)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            segments = [s for *_, s in maximal_segments(scores[a:b])]
            chance = model.log_size + np.log(max(1, b - a))
            yield max(segments, default=0.0), int(b - a), sum(max(0.0, model.rate * s - chance) for s in segments)


def passages_of(texts: pa.Array, model: ToxicityModel, base: float) -> Iterator[list[dict]]:
    """Of each text: start and end, in code points, and score of the segments that chance does not explain."""
    for data, offsets in slices(texts):
        words, stems, bounds = cells(data, offsets)
        scores = token_scores(model, words, stems, base)
        starts, ends = runs(~BREAK[data], offsets)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # before each byte
        for first, a, b in zip(offsets[:-1], bounds[:-1], bounds[1:], strict=True):
            chance = model.log_size + np.log(max(1, b - a))
            yield [
                {
                    "start": int(characters[starts[a + start]] - characters[first]),
                    "end": int(characters[ends[a + end - 1]] - characters[first]),
                    "score": float(score),
                }
                for start, end, score in maximal_segments(scores[a:b])
                if model.rate * score > chance
            ]


def extreme_values(best: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Rate and log size of the distribution of clean texts' best scores, by its moments."""
    if len(best) < 2 or best.std() == 0:
        return 1.0, 0.0
    # Scores of log-odds have a rate near 1; the cap keeps a sample without any toxic word from exceeding it by far.
    rate = min(float(np.pi / (np.sqrt(6) * best.std())), 2.0)
    return rate, float((rate * best - np.log(np.maximum(lengths, 1))).mean() - EULER)


def features(evidence: np.ndarray) -> np.ndarray:
    evidence = np.asarray(evidence, float)
    return np.stack([np.ones_like(evidence), np.log1p(evidence)], axis=1)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> tuple[ToxicityModel, float]:
    """Learn from ``labels`` (``doc_id``, ``toxic``); returns the model and the share of toxic documents.

    Null labels do not count; without any label all texts score alike.
    """
    known = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most)
    )
    # At most `most` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    counts = (
        rows.where(~calibrates)
        .select("text", "toxic")
        .mapInArrow(count_cells, "cell long, toxic int, clean int")
        .groupBy("cell")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .toPandas()
    )
    base = known.agg(F.avg("toxic")).first()[0] or 0.0
    base = min(max(base, 0.001), 0.999)
    words, stems = learn_counts(counts, base)
    model = ToxicityModel(words, stems, 1.0, 0.0, np.zeros(2))

    def evidence() -> pd.DataFrame:
        found = evidence_of("text", spark_broadcast(docs, (model, base)))
        return rows.where(calibrates).select("toxic", found.alias("found")).select("toxic", "found.*").toPandas()

    held = evidence()
    clean = held[held["toxic"] == 0]
    model.rate, model.log_size = extreme_values(clean["best"].to_numpy(), clean["words"].to_numpy())
    held = evidence()
    model.weights = fit_logistic(features(held["evidence"]), held["toxic"].to_numpy(float))
    return model, base


def spark_broadcast(docs: DataFrame, value):
    return docs.sparkSession.sparkContext.broadcast(value)


def evidence_of(text: Column | str, model) -> Column:
    """``best``, ``words`` and ``evidence`` of each text under a broadcast model."""

    def evidence(texts: pa.Array) -> pa.Array:
        rows = list(best_and_evidence(texts, *model.value))
        best, words, found = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.float64()), pa.array(words, pa.int64()), pa.array(found, pa.float64())],
            ["best", "words", "evidence"],
        )

    return F.arrow_udf(evidence, "struct<best:double,words:long,evidence:double>")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, base: float) -> DataFrame:
    """Add ``score``, the probability that a document is toxic.  A null text is an empty one."""
    constant, slope = (float(w) for w in model.weights)
    found = evidence_of("text", spark_broadcast(docs, (model, base)))["evidence"]
    return docs.withColumn("score", 1 / (1 + F.exp(-(constant + slope * F.log1p(found)))))


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, base: float) -> DataFrame:
    """Add ``passages``: start and end, in code points, and score of each toxic passage of ``text``, in order.

    They are the segments whose evidence makes up the document's score.  A null text has none."""
    known = spark_broadcast(docs, (model, base))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def passages(texts: pa.Array) -> pa.Array:
        return pa.array(passages_of(texts, *known.value), spans)

    return docs.withColumn("passages", F.arrow_udf(passages, "array<struct<start:int,end:int,score:double>>")("text"))


def held_out(doc_id: Column) -> Column:
    """Documents never learnt from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, *learn_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
