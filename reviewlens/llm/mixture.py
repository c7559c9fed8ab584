"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes over the training run.  The integral of its
schedule is its share of the mix; the inverse of its cumulative demand tells when
the run reaches a given word of the source.  So every pass over a document gets a
training position, and sorting by position gives the order of the run.

Documents of a source are taken in the order of a hash of their id.  Words are
summed for each bucket of hashes, which is all that leaves the text scan: the
bucket where a source's demand ends is then looked into more closely, and every
other document is decided by its hash alone.  No source is gathered in one place,
however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights at the start and the end of the run, dealt to the sources in order and repeated.
#: They change evenly, so their integrals are 3, 1 and 2.
SCHEDULE = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))
#: Words in the mix for each word in the corpus.
SHARE = 1.5
#: How often a source may be repeated at most.
MAX_PASSES = 2
#: Hashes fall into 2 ** BUCKET_BITS buckets for each source.
BUCKET_BITS = 12

HASH_BITS = 62


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a value that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def place_of(doc_id: Column) -> Column:
    """A document's place among its source's documents: a hash from 0 to 2 ** HASH_BITS - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], share: float) -> DataFrame:
    """Words each source gives to the mix, from one row a source with ``key`` and ``source_size``.

    A source gets its weight's part of the budget, but at most ``MAX_PASSES`` times its
    size; what is cut off goes to the others by weight.  With sources sorted by size
    per weight, those before the first that stays below its limit are cut.
    """
    by_name = Window.orderBy((F.col("key") == "").cast("int"), "key")
    all_sources = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    pick = lambda k: F.element_at(
        F.array(*[F.lit(float(w[k])) for w in schedule]), (F.col("turn") % len(schedule) + 1).cast("int")
    )
    earlier = lambda c: F.coalesce(F.sum(c).over(fullest), F.lit(0.0))
    level = (F.col("budget") - earlier("limit")) / (F.sum("weight").over(all_sources) - earlier("weight"))
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("first_weight", pick(0))
        .withColumn("last_weight", pick(1))
        .withColumn("weight", (F.col("first_weight") + F.col("last_weight")) / 2)
        .withColumn("limit", F.col("source_size") * float(MAX_PASSES))
        .withColumn("budget", share * F.sum("source_size").over(all_sources))
        .withColumn("level", level)
        .withColumn("free", F.col("level") * F.col("weight") < F.col("limit"))
        .withColumn("level", F.max_by("level", F.when(F.col("free"), -F.col("limit") / F.col("weight"))).over(all_sources))
        .withColumn("target", F.when(F.col("free"), F.col("level") * F.col("weight")).otherwise(F.col("limit")))
        .select("key", "source_size", "target", "first_weight", "last_weight")
    )


def progress_at(part: Column) -> Column:
    """How far the run is (0 to 1) when it has used up this part of a source's target.

    The demand up to time t is first * t + (last - first) * t * t / 2 over the weight's
    integral; this is its inverse.
    """
    first, last = F.col("first_weight"), F.col("last_weight")
    area = part * (first + last) / 2
    return 2 * area / (first + F.sqrt(first * first + 2 * (last - first) * area))


def take_from_sources(
    docs: DataFrame,
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    share: float = SHARE,
) -> DataFrame:
    """``doc``, a struct of a document's columns, and ``mix``, a struct of what the mix takes of it.

    ``size`` (words), ``source_size``, ``target`` (the source's), ``taken`` (words,
    repeats counted) and ``positions`` (when in the run, 0 to 1, each pass begins;
    empty if the document is left out).  The last document of a source is taken in
    part, so that sources meet their targets to the word.  A null source is a source
    of its own, a null text has no words, and documents that share an id, or have
    none, share what is left at the end of their source in proportion to their size.
    """
    keyed = lambda rows: rows.withColumns(
        {
            "key": source_key(F.col("doc.source")),
            "place": place_of(F.col("doc.doc_id")),
        }
    ).withColumn("bucket", F.shiftright("place", HASH_BITS - BUCKET_BITS))
    rows = keyed(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")))
    size = word_count(F.col("doc.text"))

    running = lambda by, order: F.coalesce(
        F.sum("words").over(Window.partitionBy(by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    buckets = rows.groupBy("key", "bucket").agg(F.sum(size).alias("words"))
    sources = source_targets(buckets.groupBy("key").agg(F.sum("words").alias("source_size")), schedule, share)
    # Words of the last, unfinished pass.
    rest = F.round("target").cast("long") % F.greatest("source_size", F.lit(1))
    placed = buckets.withColumn("before", running("key", "bucket")).join(
        sources.withColumn("passes", F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))).withColumn(
            "rest", rest
        ),
        "key",
    )
    last = placed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
    # The document at which the unfinished pass ends, among those of one bucket.
    ends = (
        rows.join(last.select("key", "bucket", "before", "rest"), ["key", "bucket"])
        .groupBy("key", "before", "rest", "place")
        .agg(F.sum(size).alias("words"))
        .withColumn("start", F.col("before") + running("key", "place"))
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("words")))
        .select("key", F.col("place").alias("end"), ((F.col("rest") - F.col("start")) / F.col("words")).alias("cut"))
    )
    rules = placed.join(ends, "key", "left").select(
        "key", "bucket", "before", "words", "source_size", "target", "first_weight", "last_weight", "passes", "end", "cut"
    )
    extra = (
        F.when(F.col("place") < F.col("end"), F.col("size"))
        .when(F.col("place") == F.col("end"), F.floor(F.col("size") * F.col("cut")))
        .otherwise(0)
    )
    within = (F.col("place") % (1 << (HASH_BITS - BUCKET_BITS))) / float(1 << (HASH_BITS - BUCKET_BITS))
    start = F.col("before") + within * F.col("words")
    passes = F.sequence(F.lit(0), F.col("passes").cast("int") + (F.col("extra") > 0).cast("int"))
    begins = lambda k: progress_at(F.least((k * F.col("source_size") + start) / F.col("target"), F.lit(1.0)))
    mixed = (
        rows.join(rules, ["key", "bucket"])
        .withColumn("size", size)
        .withColumn("extra", extra)
        .withColumn("taken", (F.col("passes") * F.col("size") + F.col("extra")).cast("long"))
        .withColumn(
            "positions",
            F.when(F.col("taken") > 0, F.transform(F.slice(passes, 1, F.size(passes) - 1), begins)).otherwise(
                F.array().cast("array<double>")
            ),
        )
    )
    return mixed.select("doc", F.struct("size", "source_size", "target", "taken", "positions").alias("mix"))


def mix_sources(docs: DataFrame, **mix) -> DataFrame:
    """Documents with ``mix`` (see ``take_from_sources``), in place of a column of that name."""
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"]
    return take_from_sources(docs, **mix).select(*kept, "mix")


def training_order(docs: DataFrame, **mix) -> DataFrame:
    """The documents as the run reads them: in order, repeated as often as the mix takes them.

    Texts stay whole: the document at which a source's target is met is read once more if
    the mix takes half of it or more, so a source misses its target by half a document at most.
    """
    passes = take_from_sources(docs, **mix).select("*", F.posexplode("mix.positions").alias("number", "position"))
    left = F.col("mix.taken") - F.col("number") * F.col("mix.size")
    whole = passes.where(2 * left >= F.col("mix.size"))
    return whole.orderBy("position", "doc.doc_id").select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document, in the order of the run; documents left out come last."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    taken = mix_sources(docs).select("doc_id", "mix.*").withColumn("position", F.get("positions", F.lit(0)))
    unused = 1 + place_of(F.col("doc_id")) / float(1 << HASH_BITS)
    return (
        taken.withColumn("order", F.coalesce("position", unused))
        .orderBy("order", "doc_id")
        .select("doc_id", "size", "source_size", "target", "taken", "position")
    )
