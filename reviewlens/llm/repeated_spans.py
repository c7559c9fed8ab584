"""Long byte strings that occur more than once in a corpus, and texts without them.

Every string of ``LENGTH`` bytes has an anchor: the position of its least hash of a few
bytes, among those that begin in its first ``REACH`` bytes.  Equal strings have their
anchors at the same offset, and what follows an anchor, its core, is part of every
string anchored there.  So a string can only be repeated if its core is.  Neighbouring
strings mostly share an anchor and form a run, so comparing cores takes one row for many
strings and rules out all text that is unique.

Where a whole run occurs again, so does each of its strings.  Only a run that shares its
core but not all of its text has to be taken apart: its pieces, of a few strings each, are
compared in the same way with those of one run of each kind with the same core, and only
the pieces that this leaves open are compared string by string.  Copies of a text, however
many, are therefore settled by their runs, and a difference next to a run costs the
strings around its edge, not the whole run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .shingles import prefix_sums, slices, span_hashes, window_hashes

LENGTH = 200
REACH = 96
#: Bytes hashed to choose an anchor.
GRAM = 16
CORE = LENGTH - REACH + 1
#: Strings in a piece of a run.
PIECE = 8
#: Bytes of text worked on at a time; their hashes then fit the processor's cache.
SLICE = 1 << 17

RUNS = "array<struct<core:bigint,whole:bigint,anchor:int,first:int,last:int>>"
PIECES = "array<struct<core:bigint,whole:bigint,anchor:int,first:int,last:int,open:boolean>>"
RESULT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings of a slice of texts by anchor.

    For each run: its text's number, hashes of its core and of all its bytes, and where its
    anchor lies and its first and last string start in the text.  Strings that would leave their text are left out.
    """
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return (np.zeros(0, np.int64),) * 6
    sums = prefix_sums(data)
    low = np.uint64((1 << 32) - 1)
    grams = window_hashes(sums, GRAM)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchors = (sliding_least(ranked, REACH)[:strings] & low).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:strings]
    inside = ends - np.arange(strings) >= LENGTH
    # Between two texts there is always a string that is not inside either.
    change = np.ones(strings + 1, bool)
    change[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    cores = span_hashes(sums, anchors[first], anchors[first] + CORE).view(np.int64)
    whole = span_hashes(sums, first, last + LENGTH).view(np.int64)
    text = np.searchsorted(offsets, first, "right") - 1
    return text, cores, whole, *(at - offsets[text] for at in (anchors[first], first, last))


def lists(counts: Sequence[int], columns: dict[str, pa.Array]) -> pa.Array:
    """Lists of structs from flat columns and the number of entries of each list."""
    offsets = np.cumsum(np.concatenate([[0], counts])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def runs_of_texts(texts: pa.Array) -> pa.Array:
    """The runs of each text; a text shorter than ``LENGTH`` bytes has none."""
    counts, parts = [], [(np.zeros(0, np.int64),) * 5]
    for data, offsets in slices(texts, SLICE):
        text, *found = anchored_runs(data, offsets)
        counts.append(np.bincount(text, minlength=len(offsets) - 1))
        parts.append(found)
    return lists(np.concatenate([[], *counts]), run_columns(parts))


def run_columns(parts: list[tuple[np.ndarray, ...]]) -> dict[str, pa.Array]:
    """Columns of runs or pieces, from their values in several texts."""
    core, whole, *places = (np.concatenate(column) for column in zip(*parts, strict=True))
    columns = {"core": pa.array(core), "whole": pa.array(whole)}
    return columns | {
        name: pa.array(column.astype(np.int32)) for name, column in zip(("anchor", "first", "last"), places, strict=True)
    }


def cut_runs(
    data: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, width: int
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Cut runs of a text into pieces of up to ``width`` strings, counted from the anchor.

    Equal strings lie equally far from their anchors, so they meet in pieces with the same
    core: the bytes that all strings of a full piece share.  Returns each piece's run, and
    its core, whole, anchor, first and last.
    """
    nearest, farthest = (anchor - last) // width, (anchor - first) // width
    counts = farthest - nearest + 1
    run = np.repeat(np.arange(len(first)), counts)
    piece = np.arange(len(run)) + np.repeat(nearest - np.cumsum(counts) + counts, counts)
    end = anchor[run] - width * piece
    start = end - width + 1
    first, last = np.maximum(first[run], start), np.minimum(last[run], end)
    sums = prefix_sums(data)
    cores = span_hashes(sums, end, start + LENGTH).view(np.int64)
    return run, (cores, span_hashes(sums, first, last + LENGTH).view(np.int64), anchor[run], first, last)


def pieces_of_runs(width: int) -> Callable[..., Column]:
    """A function of documents and some of their runs: the pieces of those runs, open where the run is."""

    def cut(docs: pa.Array, runs: pa.Array) -> pa.Array:
        counts, opens, parts = [], [np.zeros(0, bool)], [(np.zeros(0, np.int64),) * 5]
        for text, chosen in zip(docs.field("text"), runs, strict=True):
            anchor, first, last, is_open = (chosen.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
            run, found = cut_runs(bytes_of(text), *(at.astype(np.int64) for at in (anchor, first, last)), width)
            counts.append(len(run))
            opens.append(is_open[run])
            parts.append(found)
        return lists(counts, run_columns(parts) | {"open": pa.array(np.concatenate(opens))})

    return F.arrow_udf(cut, PIECES)


def without_spans(docs: pa.Array, repeated: pa.Array) -> pa.Array:
    """Size, removed bytes, removed runs and the bytes that stay, given the first and last of repeated strings in a row."""
    rows = []
    for text, found in zip(docs.field("text"), repeated, strict=True):
        data = bytes_of(text)
        depth = np.zeros(len(data) + 1, np.int32)
        if found.is_valid:
            first, last = (found.values.field(k).to_numpy() for k in range(2))
            np.add.at(depth, first, 1)
            np.add.at(depth, last + LENGTH, -1)
        removed = np.cumsum(depth[:-1]) > 0
        spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
        rows.append((len(data), int(removed.sum()), spans, data[~removed].tobytes()))
    kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part open runs into those that occur again as a whole and those to be taken apart.

    The first table has ``row``, ``first`` and ``last``.  The second has ``row`` and
    ``runs``: runs that occur once but share their core, marked ``open``, and one run of
    each other kind with such a core, to compare them with.

    Runs are shuffled once, by core, for all windows.  What is found is saved, so that the
    space of that shuffle is free again before the next one.
    """
    core, kind = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    single = F.col("open") & (F.col("times") == 1)
    found = (
        # The wider window comes first: its shuffle serves the narrower ones too.
        runs.withColumn("members", F.count("*").over(core))
        .withColumn("times", F.count("*").over(kind))
        .withColumn("number", F.row_number().over(kind.orderBy("row", "first")))
        .withColumn("shared", (F.col("members") > 1) & F.max(single).over(core))
        .select(
            *("row", "anchor", "first", "last"),
            single.alias("open"),
            (F.col("open") & (F.col("times") > 1)).alias("again"),
            (F.col("shared") & (F.col("number") == 1)).alias("compared"),
        )
        .where("again or compared")
    )
    folder = work_dir(runs.sparkSession, "runs")
    found.write.parquet(folder)
    saved = runs.sparkSession.read.parquet(folder)
    compared = saved.where("compared").groupBy("row")
    return (
        saved.where("again").select("row", "first", "last"),
        compared.agg(F.collect_list(F.struct("anchor", "first", "last", "open")).alias("runs")),
    )


def take_apart(texts: DataFrame, compared: DataFrame, width: int) -> DataFrame:
    """The pieces of up to ``width`` strings of the runs that ``settle`` left."""
    pieces = F.explode(pieces_of_runs(width)("doc", "runs")).alias("piece")
    return texts.join(compared, "row").select("row", pieces).select("row", "piece.*")


def repeated_strings(texts: DataFrame) -> DataFrame:
    """``row`` and ``repeated``: the first and last of strings in a row that all occur elsewhere."""
    runs = texts.select("row", F.explode(F.arrow_udf(runs_of_texts, RUNS)("doc.text")).alias("run"))
    again, compared = settle(runs.select("row", "run.*", F.lit(True).alias("open")))
    pieces, compared = settle(take_apart(texts, compared, PIECE))
    times = F.count("*").over(Window.partitionBy("core"))
    strings = take_apart(texts, compared, 1).select("row", "first", "last", "open", times.alias("times"))
    strings = strings.where("open and times > 1").select("row", "first", "last")
    repeated = again.union(pieces).union(strings).groupBy("row")
    return repeated.agg(F.collect_list(F.struct("first", "last")).alias("repeated"))


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay, of each document.

    A byte goes if any string of ``LENGTH`` bytes over it starts anywhere else, in the same
    document or another.  A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    # Both joins with the texts read the same columns, so that Spark can shuffle the texts once for both.
    texts = docs.select(F.struct("doc_id", text.alias("text")).alias("doc"), F.xxhash64("doc_id", text).alias("row"))
    return (
        texts.join(repeated_strings(texts), "row", "left")
        .select("doc.doc_id", F.arrow_udf(without_spans, RESULT)("doc", "repeated").alias("r"))
        .select("doc_id", "r.*")
    )


def repeated_span_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
