"""Join of documents whose sets of five-word shingles are alike, by a MinHash LSH forest.

Equal texts form one class and are compared once.  Each class has a MinHash
signature, cut into paths, one for each tree of the forest.  Classes that share a
prefix of a path form a bucket.  The prefix begins at the full path and is shortened
until the trees together reach the target recall at the threshold.

Within a bucket, classes are tied together so that no two with signatures as like as
the threshold asks stay apart, however many lie between them.  Tied classes are
candidate groups, and within each group every pair is verified on its full shingle
sets.  Groups are verified in blocks of bounded size, however large they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .shingles import WINDOW, shingle_hashes, signatures, slices

THRESHOLD = 0.8
RECALL = 0.995
TREES = 16
#: Hashes in a path, the longest prefix that can be shared.
DEPTH = 8
#: How far the part of equal hashes in two signatures may lie below the likeness of their texts.
MARGIN = 0.15
#: Share of hashes by which a class may differ from another that stands for it in a bucket.
SPREAD = 0.1
#: Classes in a block.  Two blocks are compared at a time.
BLOCK = 256
#: Shingles compared at a time.
COLUMNS = 1 << 14


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix by which the trees find a pair at the threshold with the wished recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def text_class(text: Column) -> Column:
    """The class of a text: equal texts have equal classes, and a null text is an empty one."""
    return F.md5(F.coalesce(text, F.lit("")))


def signature_bytes(texts: pa.Array) -> pa.Array:
    """Signatures as big-endian bytes, which sort like the numbers; null for a text without words."""
    rows = (s.astype(">u4").tobytes() if s.any() else None for s in signatures(texts, TREES * DEPTH))
    return pa.array(rows, pa.binary())


def shingle_bytes(texts: pa.Array) -> pa.Array:
    """The sorted distinct shingle hashes of each text, packed."""
    sets = []
    for data, offsets in slices(texts):
        hashes, bounds = shingle_hashes(data, offsets, WINDOW)
        sets += [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(sets, pa.binary())


def neighbours(apart: float, spread: float):
    """Tie the rows of each bucket together that differ in up to ``apart`` of their sketch.

    Rows come sorted by ``bucket``.  A row within ``spread`` of an earlier one is not kept to
    meet later ones: that one stands for it, and rows meet it at up to ``apart + spread``.
    Ties are rows ``a``, ``b``, no more than join the bucket's parts.  Rows kept of the first
    and last bucket, which may go on in another partition, are returned without ``b``.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, names, parts, kept, first = None, [], np.zeros(0, int), None, True

        def border() -> pd.DataFrame:
            return pd.DataFrame({"a": names, "b": None, "bucket": bucket, "sketch": [k.tobytes() for k in kept]})

        for batch in batches:
            if batch.empty:
                continue
            keys, classes = batch["bucket"].to_numpy(), batch["class"].to_numpy()
            rows = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(len(batch), -1)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(starts, append=len(keys))
            # Buckets of one row have nothing to tie, unless they go on before or after the batch.
            several = sizes > 1
            several[[0, -1]] = True
            ties = []
            for start, size in zip(starts[several].tolist(), sizes[several].tolist(), strict=True):
                if keys[start] != bucket:
                    if bucket is not None and first:
                        yield border()
                        first = False
                    bucket, names, parts, kept = keys[start], [], np.zeros(0, int), rows[:0]
                for row in range(start, start + size):
                    far = (kept != rows[row]).mean(axis=1)
                    near = far <= apart + spread
                    met, at = np.unique(parts[near], return_index=True)
                    ties += [(classes[row], names[k]) for k in np.flatnonzero(near)[at]]
                    part = met[0] if len(met) else len(names)
                    parts[np.isin(parts, met)] = part
                    if not (far <= spread).any():
                        names.append(classes[row])
                        parts = np.append(parts, part)
                        kept = np.concatenate([kept, rows[row : row + 1]])
            yield pd.DataFrame(ties, columns=["a", "b"]).assign(bucket=0, sketch=None)
        if bucket is not None:
            yield border()

    return link


def sketch_bytes(signature: pa.Array) -> pa.Array:
    """The last byte of each hash: as many are equal as in the signatures, but for one in 256 by chance."""
    return pa.array((s[3::4] for s in signature.to_pylist()), pa.binary())


def candidate_groups(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``node`` and ``component`` of the classes that the forest ties to others."""
    shared = prefix_length(threshold, recall)
    prefix = lambda t: F.xxhash64(t, F.substring("signature", t * (4 * DEPTH) + 1, F.lit(4 * shared)))
    rows = (
        classes.where("signature is not null")
        .select("class", "signature", F.arrow_udf(sketch_bytes, "binary")("signature").alias("sketch"))
        .select("class", "sketch", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), prefix)).alias("bucket"))
    )
    apart, columns = 1 - threshold + MARGIN, "a string, b string, bucket long, sketch binary"
    # Large buckets are dealt to several partitions; what these keep of them meets afterwards.
    met = cut_lineage(
        rows.repartitionByRange("bucket", "class")
        .sortWithinPartitions("bucket", "class")
        .mapInPandas(neighbours(apart, SPREAD), columns)
    )
    borders = met.where("b is null").select(F.col("a").alias("class"), "bucket", "sketch")
    across = borders.repartition("bucket").sortWithinPartitions("bucket", "class").mapInPandas(neighbours(apart + 2 * SPREAD, 0.0), columns)
    return connected_components(met.unionByName(across).where("b is not null").select("a", "b"))


def verify_blocks(threshold: float):
    """Count each class's links in a pair of blocks, and tie linked classes together."""

    def verify(table: pa.Table) -> pa.Table:
        names, blocks = table["class"].to_pylist(), table["block"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        row, ids = row[counts[ids] > 1], ids[counts[ids] > 1]
        order = np.argsort(ids, kind="stable")
        row, ids = row[order], ids[order]
        common = np.zeros((len(sets), len(sets)))
        first = 0
        while first < len(ids):
            last = np.searchsorted(ids, ids[first] + COLUMNS)
            part = np.zeros((len(sets), int(ids[last - 1] - ids[first]) + 1), np.float32)
            part[row[first:last], ids[first:last] - ids[first]] = 1
            common += part @ part.T
            first = last
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        # Pairs within a block are counted where it meets itself.
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= blocks[:, None] != blocks[None, :]
        label = np.arange(len(sets))
        while True:
            least = np.where(linked, label[None, :], len(sets)).min(axis=1, initial=len(sets))
            new = np.minimum(label, least)
            if (new == label).all():
                break
            label = new
        return pa.table(
            {"class": names, "n_links": linked.sum(axis=1).astype(np.int64), "tied": [names[k] for k in label]}
        )

    return verify


def link_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Classes of equal texts, and the links and near-duplicate groups of those that have any.

    The first has ``class`` and ``copies``; the second ``class``, ``n_links`` (other
    classes at or above the threshold) and ``group``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    classes = cut_lineage(
        docs.select(text_class(text).alias("class"), F.arrow_udf(signature_bytes, "binary")(text).alias("signature"))
        .groupBy("class")
        .agg(F.first("signature").alias("signature"), F.count("*").alias("copies"))
    )
    groups = cut_lineage(candidate_groups(classes, threshold, recall))
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").select(
        F.col("node").alias("class"),
        "component",
        F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / BLOCK)).cast("int").alias("block"),
    )
    members = (
        docs.select(text_class(text).alias("class"), text.alias("text"))
        .join(sized, "class")
        .dropDuplicates(["class"])
        .withColumn("shingles", F.arrow_udf(shingle_bytes, "binary")("text"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "class", "component", "block", "shingles",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    verified = cut_lineage(
        members.groupBy("component", "low", "high").applyInArrow(
            verify_blocks(threshold), "class string, n_links long, tied string"
        )
    )
    tied = connected_components(verified.select(F.col("class").alias("a"), F.col("tied").alias("b")))
    links = verified.groupBy("class").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")
    return classes.select("class", "copies"), links.join(
        tied.select(F.col("node").alias("class"), F.col("component").alias("group")), "class"
    )


def join_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Documents of one near-duplicate group, copies included, have the same
    ``class_id``: the least ``doc_id`` among them.  ``n_links`` counts the other texts
    that are alike, whatever their number of copies.  Texts without words are equal to
    each other at most; those with fewer than five words count as one shingle.
    """
    _, links = link_classes(docs, threshold, recall)
    rows = docs.select("doc_id", text_class(F.col("text")).alias("class"))
    grouped = cut_lineage(
        rows.join(links, "class", "left").select(
            "doc_id", F.coalesce("group", "class").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links")
        )
    )
    first = grouped.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(first, "group").select("doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One document of each near-duplicate group: the one with the least ``doc_id`` (null before all).

    Texts without words are not duplicates of each other and all stay.
    """
    _, links = link_classes(docs, threshold, recall)
    keyed = docs.withColumn("near_class", text_class(F.col("text")))
    rows = keyed.select("doc_id", F.col("near_class").alias("class"))
    kept = (
        rows.join(links.select("class", "group"), "class", "left")
        .groupBy(F.coalesce("group", "class").alias("group"))
        .agg(F.min(F.struct("doc_id", "class")).alias("kept"))
        .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.class").alias("kept_class"))
    )
    same = (keyed["near_class"] == kept["kept_class"]) & keyed["doc_id"].eqNullSafe(kept["kept_id"])
    # Groups can have the same least id, but no text in common.
    return keyed.join(kept, same).dropDuplicates(["kept_id", "kept_class"]).select(*[keyed[c] for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and to how many other texts it is linked."""
    return join_near_duplicates(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
