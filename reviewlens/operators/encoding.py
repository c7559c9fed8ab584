"""Global ranks and dense integer codes without a single-partition window.

``global_index`` numbers rows 0..n-1 in a total order the way a distributed
sort does: range-partition on the order, sort within partitions, remember each
row's partition and position, save that to the checkpoint folder, then add the
row counts of all earlier partitions.  Only one row per partition ever reaches
a single task, so the ranking scales with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (break ties with key columns) for the
    numbering to be repeatable.
    """
    return global_index_and_count(df, order, index_col)[0]


def global_index_and_count(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> tuple[DataFrame, int]:
    """``global_index`` plus the row count, read from the per-partition counts
    rather than from another pass over the data."""
    order = list(order)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    per_part = ranged.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")
    )
    # One row per partition: a bounded table, so the running sum and the broadcast are cheap.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(per_part.withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))))
    total = offsets.agg(F.sum("__n")).first()[0] or 0
    indexed = (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(index_col, F.col("__start") + F.col("__pos") - F.col("__first"))
        .drop("__part", "__pos", "__n", "__first", "__start")
    )
    return indexed, int(total)


def category_codes(df: DataFrame, col: str, code_col: str | None = None) -> DataFrame:
    """Dense 0-based codes of the distinct non-null values of ``col`` in ascending
    code-point order, joined back onto ``df`` (null values get code -1)."""
    code_col = code_col or f"{col}_code"
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    codes = global_index(values, [F.col(col).asc()], code_col).withColumn(
        code_col, F.col(code_col).cast("int")
    )
    out = df.join(codes, col, "left").withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)))
    return out


def dense_codes(df: DataFrame, cols: Sequence[str], suffix: str = "_code") -> DataFrame:
    """``category_codes`` for several columns with one distributed sort: the distinct
    values of all columns, tagged by column, are numbered in (column, value) order
    and each column's numbers are shifted to start at 0.  Nulls get -1."""
    cols = list(cols)
    values = None
    for k, c in enumerate(cols):
        v = df.select(F.lit(k).alias("__c"), F.col(c).alias("__v")).where(F.col("__v").isNotNull())
        values = v if values is None else values.unionByName(v)
    indexed, _ = global_index_and_count(values.distinct(), [F.col("__c").asc(), F.col("__v").asc()], "__i")
    # One row per column: a bounded table.
    starts = indexed.groupBy("__c").agg(F.min("__i").alias("__s"))
    coded = indexed.join(F.broadcast(starts), "__c").select(
        "__c", "__v", (F.col("__i") - F.col("__s")).cast("int").alias("__code")
    )
    out = df
    for k, c in enumerate(cols):
        table = coded.where(F.col("__c") == k).select(F.col("__v").alias(c), F.col("__code").alias(c + suffix))
        out = out.join(table, c, "left").withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(-1)))
    return out


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """``(value, n_rows, code)`` for ``col``: codes ordered by frequency descending,
    then value ascending, as a frequency-ordered label indexer assigns them."""
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return global_index(counts, [F.col("n_rows").desc(), F.col("value").asc()], "code").withColumn(
        "code", F.col("code").cast("int")
    )


def frequency_codes(df: DataFrame, col: str, code_col: str | None = None) -> DataFrame:
    """Join frequency-ordered codes of ``col`` onto ``df``; null values are rejected."""
    code_col = code_col or f"{col}_code"
    if df.where(F.col(col).isNull()).limit(1).count():
        raise ValueError(f"column {col} holds nulls, which cannot be encoded")
    table = frequency_table(df, col).select(F.col("value").alias(col), F.col("code").alias(code_col))
    return df.join(table, col, "inner")


def ordered_codes(table: DataFrame, column: str) -> DataFrame:
    """A ``code`` for each value of ``column`` that is not null; codes sort like the values."""
    values = table.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    return cut_lineage(values.withColumn("code", F.monotonically_increasing_id()))


def decode(coded: DataFrame, codes: DataFrame, column: str, name: str, most: int = 1_000_000) -> DataFrame:
    """``coded`` with ``name``, the value behind the code in ``column``, in place of that column.

    Up to ``most`` codes are sent to where the rows are, as there are usually many more rows."""
    values = codes.toDF(name, column)
    return coded.join(F.broadcast(values) if codes.count() <= most else values, column).drop(column)
