"""Resharding that moves the fewest bytes.

Old shards supply bytes and new shards take them, up to equal capacities.  A new shard
can take over the place of one old shard.  In this flow network a byte that stays in
place costs nothing and one that moves costs one.  A place saves the smaller of what its
old shard holds and what its new one takes, so the cheapest flow gives the places of the
largest old shards to new ones, fills these free edges first, and then sends what is
left over to whatever room is left.  All of this works on one row a shard.

Documents realise the flow.  Within an old shard they are laid out by a hash, and
the line is cut where one edge's bytes end and the next one's begin.  Large
documents are cut first, and smaller ones then make up for the bytes by which those
missed their mark.  A cut is a hash, so a scan of the texts knows each document's
new shard at once, and only shards that gain or lose documents are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Documents over these parts of a shard are placed before smaller ones.
CLASSES = (0.1, 0.01, 0.001)
#: Hashes fall into 2 ** BUCKET_BITS buckets, so that no sum over a shard needs one task.
BUCKET_BITS = 10
#: Bytes in a written file.
FILE_BYTES = 256 << 20


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def place_of(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 1)


def bucket_of(place: str) -> Column:
    return F.shiftright(place, 63 - BUCKET_BITS)


def before(value: str, by: list[str], order: list[str]) -> Column:
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(window), F.lit(0))


def running_total(rows: DataFrame, value: str, by: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier places of the same group, bucket by bucket."""
    rows = rows.withColumn("bucket", bucket_of("place"))
    sums = rows.groupBy(*by, "bucket").agg(F.sum(value).alias("part"))
    sums = sums.withColumn("base", before("part", by, ["bucket"])).drop("part")
    inner = before(value, [*by, "bucket"], ["place"])
    return rows.join(sums, [*by, "bucket"]).withColumn(name, F.col("base") + inner).drop("base", "bucket")


def plan_transfers(old: DataFrame, shards: int) -> DataFrame:
    """The cheapest flow from old shards to new ones of equal capacity.

    ``old`` has ``old`` (any value that sorts) and ``bytes``.  Returns ``old``,
    ``shard`` and ``bytes`` of each edge used.  The largest old shards keep their place
    (the first in order on a tie), so no other flow moves fewer bytes.
    """
    total = F.sum("bytes").over(Window.partitionBy())
    kept = (
        old.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("bytes"), "old")))
        .withColumn("shard", F.row_number().over(Window.orderBy(F.col("rank") > shards, "old")) - 1)
        .withColumn("room", F.when(F.col("shard") < shards, total / shards).otherwise(0.0))
        .withColumn("stay", F.least("room", "bytes"))
    )
    stay = kept.where("stay > 0").select("old", "shard", F.col("stay").alias("bytes"))
    spare = kept.withColumn("left", F.col("bytes") - F.col("stay")).where("left > 0")
    capacity = old.agg((F.sum("bytes") / shards).alias("capacity"))
    gaps = (
        capacity.select("capacity", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
        .join(kept.select("shard", "stay"), "shard", "left")
        .withColumn("left", F.col("capacity") - F.coalesce("stay", F.lit(0.0)))
        .where("left > 0")
    )
    # Spare bytes and gaps are laid out on one line each; sweeping both gives the moves.
    starts = spare.select("old", F.lit(None).cast("int").alias("shard"), before("left", [], ["old"]).alias("at")).union(
        gaps.select(F.lit(None).cast(spare.schema["old"].dataType), "shard", before("left", [], ["shard"]).alias("at"))
    )
    order = Window.orderBy("at", "old", "shard")
    end = spare.agg(F.sum("left").alias("end"))
    moves = (
        starts.join(end)
        .select(
            F.last("old", True).over(order).alias("old"),
            F.last("shard", True).over(order).alias("shard"),
            (F.least(F.coalesce(F.lead("at").over(order), F.col("end")), F.col("end")) - F.col("at")).alias("bytes"),
        )
        .where("bytes > 0 and old is not null and shard is not null")
    )
    return stay.union(moves)


def transfer_rules(rows: DataFrame, shards: int) -> DataFrame:
    """For each old shard and size class, ``ends``: up to which place which new shard takes documents.

    ``rows`` has ``old``, ``place`` and ``size``, one row a document.
    """
    capacity = rows.agg(F.sum("size") / shards).first()[0] or 1
    size_class = lambda size: sum((size <= capacity * c).cast("int") for c in CLASSES)
    rows = cut_lineage(running_total(rows.withColumn("size_class", size_class(F.col("size"))), "size", ["old", "size_class"], "start"))
    need = cut_lineage(plan_transfers(rows.groupBy("old").agg(F.sum("size").alias("bytes")), shards))
    rules = None
    for number in range(len(CLASSES) + 1):
        part = rows.where(F.col("size_class") == number)
        whole = F.sum("bytes").over(Window.partitionBy("old"))
        upto = F.sum("bytes").over(Window.partitionBy("old").orderBy("shard"))
        cuts = (
            need.where("bytes > 0")
            .select("old", F.struct((upto / whole).alias("upto"), "shard").alias("cut"))
            .groupBy("old")
            .agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
            .join(part.groupBy("old").agg(F.sum("size").alias("total")), "old")
        )
        middle = (F.col("start") + F.col("size") / 2) / F.col("total")
        chosen = F.element_at(F.filter("cuts", lambda c: (c["upto"] > middle) | (c["upto"] > 1 - 1e-9)), 1)["shard"]
        ends = cut_lineage(
            part.join(cuts, "old")
            .groupBy("old", "size_class", chosen.alias("shard"))
            .agg(F.max("place").alias("end"), F.sum("size").alias("placed"))
        )
        need = need.join(ends.select("old", "shard", "placed"), ["old", "shard"], "left").select(
            "old", "shard", (F.col("bytes") - F.coalesce("placed", F.lit(0))).alias("bytes")
        )
        rules = ends if rules is None else rules.union(ends)
    return rules.groupBy("old", "size_class").agg(
        F.array_sort(F.collect_list(F.struct("end", "shard"))).alias("ends"), F.lit(float(capacity)).alias("capacity")
    )


def new_shard(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``shard`` to rows with ``old``, ``place`` and ``size``."""
    limit = rules.agg(F.max("capacity")).first()[0] or 1.0
    size_class = sum((F.col("size") <= limit * c).cast("int") for c in CLASSES)
    chosen = F.element_at(F.filter("ends", lambda e: e["end"] >= F.col("place")), 1)["shard"]
    return (
        rows.withColumn("size_class", size_class)
        .join(rules, ["old", "size_class"])
        .withColumn("shard", chosen)
        .drop("ends", "capacity", "size_class")
    )


def rewrite_shards(docs: DataFrame, rules: DataFrame, target: str) -> None:
    """Write the shards that gain or lose documents to ``target``, a new folder, as ``shard=<n>``.

    ``docs`` has ``__old``, ``__place`` and ``__size`` besides its own columns, of which one
    named ``shard`` is replaced.
    """
    flat = rules.select("old", F.explode("ends.shard").alias("shard")).distinct()
    alone = F.count("*").over(Window.partitionBy("old")) + F.count("*").over(Window.partitionBy("shard")) == 2
    affected = flat.withColumn("alone", alone).groupBy("shard").agg(F.min("alone").alias("same")).where("not same")
    capacity = rules.agg(F.max("capacity")).first()[0] or 1.0
    files = int(capacity // FILE_BYTES) + 1
    own = [c for c in docs.columns if c not in ("shard", "__old", "__place", "__size")]
    rows = docs.select(F.col("__old").alias("old"), F.col("__place").alias("place"), F.col("__size").alias("size"), F.struct(*own).alias("doc"))
    (
        new_shard(rows, rules)
        .join(affected.select("shard"), "shard")
        .repartition("shard", F.pmod("place", F.lit(files)))
        .select("doc.*", "shard")
        .write.partitionBy("shard")
        .parquet(target)
    )


def reshard_documents(spark: SparkSession, root: str, shards: int = SHARDS, target: str | None = None) -> DataFrame:
    """Move the documents of the table's files into shards of equal size, and say where each one went.

    ``slot`` counts the documents of a shard from 0.  The law is ``bytes``: shards are
    equal in size, so adding one moves documents between any of them.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "*",
        F.col("_metadata.file_path").alias("__old"),
        place_of(F.col("doc_id"), F.col("text")).alias("__place"),
        document_size(F.col("text")).alias("__size"),
    )
    rows = cut_lineage(
        docs.select(
            "doc_id",
            F.col("__old").alias("old"),
            F.col("__place").alias("place"),
            F.col("__size").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        )
    )
    # Rules are few.  Once they are written Spark knows it, and does not move texts to meet them.
    folder = work_dir(spark, "transfer_rules")
    transfer_rules(rows.select("old", "place", "size"), shards).write.parquet(folder)
    rules = spark.read.parquet(folder)
    rewrite_shards(docs, rules, target or work_dir(spark, "documents"))
    placed = new_shard(rows, rules).withColumn("one", F.lit(1))
    return running_total(placed, "one", ["shard"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
