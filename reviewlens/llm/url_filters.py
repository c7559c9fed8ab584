"""URL filters: listed rules first, and rules mined from what the list decides for all other URLs.

A URL is a set of tokens: the labels of its host and the names in its path.  FP-growth
finds the combinations of tokens that occur often together with a verdict.  A combination
becomes a rule if nearly all URLs with it have that verdict; URLs that the list leaves open
count against it, so a rule never reaches far beyond what the list covers.  Rules are kept
in an inverted index under their rarest token, by which the tokens of a URL find them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir

ALLOW, BLOCK = "allow", "block"
#: Share of all URLs that a combination of tokens and its verdict must have.
SUPPORT = 0.001
#: Share of the URLs with a combination that must have its verdict.
CONFIDENCE = 0.8


class ListedRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


LISTED = (
    ListedRule("net", "/", BLOCK),
    ListedRule("example.net", "/en/", ALLOW),
    ListedRule("example.com", "/de/", BLOCK),
    ListedRule("org", "/fr/", ALLOW),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[ListedRule]) -> Column:
    """Name and verdict of the longest rule for a URL's host, or a domain above it, and the start of its path.

    The list is written into the query, so it must be short.
    """
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The labels of the host, ending in a dot, and the names in the path, without repeats or numbers."""
    labels = F.transform(F.split(host, r"\."), lambda label: F.when(label != "", F.concat(label, F.lit("."))))
    names = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"([\p{L}\p{N}_-]+)"), 1), lambda n: F.when(~n.rlike("^[0-9]+$"), n))
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(labels, names))))


def transactions(urls: DataFrame, support: float) -> DataFrame:
    """``items`` of each URL: its frequent tokens, and its verdict behind an equals sign if it has one.

    Combinations double with each token, so the last token stands for all that occur in the same URLs.
    """
    sets = cut_lineage(urls.groupBy("tokens", "verdict").count())
    total = sets.agg(F.sum("count")).first()[0] or 0
    each = sets.withColumn("token", F.explode("tokens"))
    where = F.sum(F.xxhash64("tokens", "verdict").cast("decimal(38,0)"))
    uses = each.groupBy("token").agg(F.sum("count").alias("uses"), where.alias("where")).where(F.col("uses") >= support * total)
    frequent = uses.groupBy("uses", "where").agg(F.max("token").alias("token")).select("token")
    items = F.array_compact(F.array_append(F.collect_list("token"), F.concat(F.lit("="), F.col("verdict"))))
    chosen = each.join(frequent, "token").groupBy("tokens", "verdict", "count").agg(items.alias("items"))
    # One row for each URL again, in two steps, so that no task writes out a common set alone.
    block = 10_000
    blocks = chosen.select("items", "count", F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(block))).alias("first"))
    size = F.least(F.col("count") - F.col("first"), F.lit(block)).cast("int")
    return blocks.repartition("first", "items").select("items", F.explode(F.array_repeat(F.lit(0), size))).select("items")


def mine_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from ``urls`` with ``tokens`` and ``verdict`` (null where it is not known).

    Returns ``token`` (the rarest of a rule's tokens), ``tokens``, ``verdict``,
    ``confidence`` and ``support``.  A rule is left out where some of its tokens make a
    rule with the same verdict that is as sure.  Of tokens that occur in the same URLs
    only the last one is named.
    """
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(transactions(urls, support))
    verdict = F.col("consequent")[0]
    found = model.associationRules.where(verdict.startswith("=")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(verdict, 2, 10).alias("verdict"), "confidence", "support"
    )
    uses = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = cut_lineage(
        found.withColumn("token", F.explode("tokens"))
        .join(uses, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    )
    part = rules.select("token", F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("sure"))
    needless = (
        rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
        .join(part, ["token", "verdict"])
        .where((F.size("part") < F.size("tokens")) & (F.col("sure") >= F.col("confidence")))
        .where(F.size(F.array_except("part", "tokens")) == 0)
    )
    return rules.join(needless.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule for each set of ``tokens`` that any rule fits; the longer rule on a tie."""
    posted = rules.select("token", F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    surest = F.struct("confidence", F.size("needed"), "support", "needed", "verdict")
    return (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(posted, "token")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by("verdict", surest).alias("mined"))
    )


def filter_urls(pages: DataFrame, rules: Sequence[ListedRule] = LISTED, folder: str | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest listed rule decides; ``rule`` is its name.  Where none fits, mined rules do,
    and a URL that they leave open too is allowed, an empty or null one included.  Mined
    verdicts are kept in ``folder``.  Columns of the added names are replaced.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "url_rules")
    parsed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    parsed = parsed.withColumns(
        {"__listed": listed_rule(F.col("host"), F.col("path"), rules), "__tokens": url_tokens(F.col("host"), F.col("path"))}
    )
    urls = parsed.select(F.col("__tokens").alias("tokens"), F.col("__listed.verdict").alias("verdict"))
    mined = match_rules(urls.where("verdict is null").select("tokens").distinct(), mine_rules(urls))
    # Allowing is the default, so only what is blocked is kept; once written, its size decides how it is joined.
    mined.where(F.col("mined") == BLOCK).select(F.col("tokens").alias("__tokens"), "mined").write.parquet(folder)
    return (
        parsed.join(spark.read.parquet(folder), "__tokens", "left")
        .withColumns(
            {
                "rule": F.col("__listed.name"),
                "verdict": F.coalesce(F.col("__listed.verdict"), F.col("mined"), F.lit(ALLOW)),
            }
        )
        .drop("__tokens", "__listed", "mined")
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
