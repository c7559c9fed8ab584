"""Differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ between two versions with one row per non-null key.

    ``change`` is ``added``, ``dropped`` or ``changed``; ``changed_fields`` lists the columns
    that differ, in table order, and is empty unless both versions have the key.  Null
    equals null and NaN equals NaN.  ``old`` and ``new`` are the whole rows, null where
    there is none."""
    fields: Sequence[str] = [c for c in old.columns if c != key]
    whole = lambda df, name: df.select(key, F.struct(*fields).alias(name))
    both = whole(old, "old").join(whole(new, "new"), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fields]
    met = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(met, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    return (
        both.withColumn("changed_fields", changed)
        .where(~met | (F.size("changed_fields") > 0))
        .select(key, change.alias("change"), "changed_fields", "old", "new")
    )
