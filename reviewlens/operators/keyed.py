"""Keyed-table semantics: one surviving row per primary key.

A primary-keyed store turns repeated keys into upserts.  Here the survivor of
each key is chosen by one aggregation, ``min`` over a struct whose fields are
the preference order.  Spark orders struct fields with nulls first and NaN
above every number, which is exactly the tie-break rule.  Because ``min`` is
combined map-side before the shuffle, a key holding a large share of the rows
is reduced to one row per map task and never lands whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATEST_FIRST = "__latest_first"
_PICK = "__pick"
_MAX_LONG = 9223372036854775807


def latest_first(time_col: str) -> Column:
    """Sort key that puts the latest instant first and nulls last."""
    return F.coalesce(-F.unix_micros(F.col(time_col)), F.lit(_MAX_LONG))


def null_key_filter(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order`` and then in the remaining
    columns (table order, nulls first, NaN above numbers).  Output keeps ``df``'s columns."""
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias(_PICK))
    return picked.select(*[F.col(k) if k in keys else F.col(f"{_PICK}.{k}").alias(k) for k in cols])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("asin", "reviewerID"),
    time_col: str = "unixReviewTime",
) -> DataFrame:
    """One row per non-null key: the latest ``time_col`` wins (null oldest); ties go to
    the row smallest in the other columns in table order."""
    keys = list(keys)
    kept = df.where(null_key_filter(keys))
    return pick_per_key(kept, keys, [latest_first(time_col)])


def null_key_rows(df: DataFrame, keys: Sequence[str] = ("asin", "reviewerID")) -> DataFrame:
    """Rows a keyed store rejects: any key part null."""
    return df.where(~null_key_filter(list(keys)))
