"""Table profiling: typed summaries computed in one pass each.

Each profile is a single ``agg`` over the table (partial aggregation on every
executor, a one-row result), reshaped into one typed row per column with
``stack``.  Nothing is collected except the final small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_missing

_SHORT_TYPES = {"string": "string", "double": "double", "timestamp": "timestamp", "int": "int", "bigint": "bigint"}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unpivot(row: DataFrame, names: Sequence[str], fields: Sequence[str], schema: Sequence[str]) -> DataFrame:
    """Turn one wide row with columns ``<name>__<field>`` into one row per name."""
    parts = []
    for n in names:
        parts.append(f"'{n}'")
        parts.extend(_quoted(f"{n}__{f}") for f in fields)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(schema)})"
    return row.selectExpr(expr)


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev (null below two values), min and max per column, as doubles."""
    aggs: list[Column] = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    return _unpivot(
        row, cols, ["count", "mean", "stddev", "min", "max"], ["column", "count", "mean", "stddev", "min", "max"]
    )


def describe_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``describe_columns`` plus linearly interpolated 25th, 50th and 75th percentiles."""
    aggs: list[Column] = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    for c in cols:
        row = (
            row.withColumn(f"{c}__q25", F.col(f"{c}__q")[0])
            .withColumn(f"{c}__q50", F.col(f"{c}__q")[1])
            .withColumn(f"{c}__q75", F.col(f"{c}__q")[2])
        )
    return _unpivot(
        row,
        cols,
        ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"],
        ["column", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"],
    )


def column_info(df: DataFrame) -> DataFrame:
    """Position, short type name and non-null count per column (NaN counts as non-null)."""
    names = df.columns
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(_quoted(n))).alias(f"c{i}") for i, n in enumerate(names)]
    row = df.agg(*aggs)
    parts = []
    for i, n in enumerate(names):
        parts += [str(i), f"'{n}'", f"'{_SHORT_TYPES.get(types[n], types[n])}'", f"c{i}"]
    expr = f"stack({len(names)}, {', '.join(parts)}) as (position, column, data_type, non_null)"
    return row.selectExpr(expr, "__rows as rows").select(
        F.col("position").cast("int"), "column", "data_type", F.col("non_null").cast("bigint"), "rows"
    )


def missing_percent(df: DataFrame) -> DataFrame:
    """Share of rows, in percent, where each column is null (or NaN for doubles)."""
    aggs = [
        (F.avg(is_missing(_quoted(n), t).cast("double")) * 100.0).alias(f"m{i}")
        for i, (n, t) in enumerate(df.dtypes)
    ]
    row = df.agg(*aggs)
    parts = []
    for i, n in enumerate(df.columns):
        parts += [f"'{n}'", f"m{i}"]
    return row.selectExpr(f"stack({len(df.columns)}, {', '.join(parts)}) as (column, missing_pct)")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct values per column, nulls and NaN left out."""
    aggs = []
    for i, (n, t) in enumerate(df.dtypes):
        c = F.col(_quoted(n))
        if t in ("double", "float"):
            c = F.when(~F.isnan(c), c)
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
    row = df.agg(*aggs)
    parts = []
    for i, n in enumerate(df.columns):
        parts += [f"'{n}'", f"d{i}"]
    return row.selectExpr(f"stack({len(df.columns)}, {', '.join(parts)}) as (column, n_distinct)").select(
        "column", F.col("n_distinct").cast("bigint")
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` with a 1-based ``rank``.  Spark plans an
    ORDER BY with LIMIT as a per-partition top-n followed by a small merge."""
    top = df.orderBy(*order_by).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(*order_by)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))
