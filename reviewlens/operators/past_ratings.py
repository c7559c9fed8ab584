"""What was known of a group's ratings just before each of its rows was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: The slice of rows without a time, before all others.
NO_DAY = -(2**40)


def known_before(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Versions and rows of one table in order, with what each key had before.

    ``versions`` has ``asin``, ``reviewerID``, ``time`` and ``rating``, one row per key and time;
    ``rows`` has the first three.  ``own`` is the key's rating just before, null without one."""
    both = versions.withColumn("is_version", F.lit(1)).unionByName(
        rows.select("asin", "reviewerID", "time", F.lit(None).cast("double").alias("rating"), F.lit(0).alias("is_version"))
    )
    # At the same time a row comes before the version, so that it does not know it yet.
    earlier = Window.partitionBy("asin", "reviewerID").orderBy("time", "is_version").rowsBetween(Window.unboundedPreceding, -1)
    day = F.coalesce(F.floor(F.unix_seconds("time") / DAY), F.lit(NO_DAY))
    return both.withColumn("own", F.last("rating", True).over(earlier)).withColumn("day", day)


def past_ratings(known: DataFrame, group: str, member: str, prefix: str) -> DataFrame:
    """``asin``, ``reviewerID`` and the number, mean and age in days of the ratings that the
    other ``member``s of each row's ``group`` had just before, from ``known_before``.

    A version adds a rating, or replaces the member's last one, so that running sums tell
    the state at any time.  They run within the days of a group and then over its days, so
    that a group with a large share of all rows is spread over many tasks."""
    is_version = F.col("is_version") == 1
    at, who = F.when(is_version, F.col("time")), F.when(is_version, F.col(member))
    within = Window.partitionBy(group, "day").orderBy("time", "is_version", member)
    so_far, before = (within.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    last = lambda c, window: F.last(c, True).over(window)
    # When another member than the last one had its last version: it ends where the member changes.
    changed = F.when(is_version & (last(who, before) != who), last(at, before))
    state = known.withColumns(
        {
            "n": F.sum(F.when(is_version & F.col("own").isNull(), 1).otherwise(0)).over(so_far),
            "total": F.sum(F.when(is_version, F.col("rating") - F.coalesce("own", F.lit(0.0))).otherwise(0.0)).over(so_far),
            "who": last(who, so_far),
            "at": last(at, so_far),
            "changed": changed,
        }
    ).withColumn("other_at", last("changed", so_far))
    names = ("n", "total", "who", "at", "other_at")
    ends = F.max_by(F.struct(*names), F.struct("time", "is_version", member)).alias("end")
    days = state.groupBy(group, "day").agg(ends).select(group, "day", "end.*")
    earlier = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    other = F.coalesce("other_at", F.when(last("who", earlier) != F.col("who"), last("at", earlier)))
    carried = days.withColumn("other", other).select(
        group,
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("total0"),
        *(last(c, earlier).alias(f"{name}0") for c, name in (("who", "who"), ("at", "at"), ("other", "other_at"))),
    )

    def by_others(who: str, at: str, other_at: str) -> Column:
        return F.when(F.col(who) != F.col(member), F.col(at)).otherwise(F.col(other_at))

    n = F.col("n") + F.col("n0") - F.col("own").isNotNull().cast("int")
    total = F.col("total") + F.col("total0") - F.coalesce("own", F.lit(0.0))
    latest = F.coalesce(by_others("who", "at", "other_at"), by_others("who0", "at0", "other_at0"))
    age = F.floor((F.unix_micros("time") - F.unix_micros(latest)) / (DAY * 1_000_000)).cast("int")
    return state.where(~is_version).join(carried, [group, "day"]).select(
        "asin", "reviewerID", n.alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_mean"), age.alias(f"{prefix}_days")
    )
