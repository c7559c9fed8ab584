"""Quality rules for documents, first of all the frequency of lines across documents.

A line that many documents of a host share is boilerplate: navigation, notices,
slogans.  Lines are normalised and hashed, and the distinct documents that hold a
line are counted for each host.  Lines above the limit are removed, and a document
with too few words left is rejected.

Near copies of one document share all their lines without any of them being
boilerplate.  They count once: documents are told apart by a sketch, the least and
the greatest hash of their five-word windows, which near copies mostly have in common
and unrelated texts do not.

All steps are DataFrame expressions.  A document's text never takes part in a
shuffle: only line hashes do, and the few lines above a limit come back as one
list for each host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: White space that separates words, as a character class.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 5

#: A line is boilerplate if more than this share of a host's documents hold it ...
MAX_SHARE = 0.02
#: ... and more than this many do, so that small hosts keep what a few documents share.
MAX_DOCUMENTS = 20
#: A document is rejected when the removal leaves fewer words than this.
MIN_WORDS = 10


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def windows_of(words: str) -> Column:
    """Hashes of all windows of five words of a column of word lists; none for shorter texts."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)]))


def with_repeated_words(docs: DataFrame, windows: str) -> DataFrame:
    """Add ``n_repeat_words``: how many words lie in windows that occur more than once.

    Hash and position are packed into one number each, so one sort brings equal
    windows together; their positions, sorted again, say how far each one reaches
    before the next begins.  Each list is a column of its own, so that it is made
    once for a document and not once for each of its words.
    """
    low = F.pow(F.lit(2), F.length(F.bin(F.size(windows)))).cast("long") - 1
    pack = lambda value, i: value.bitwiseAND(F.bitwise_not(F.col("low"))).bitwiseOR(i.cast("long"))
    window = lambda k: F.get(windows, F.get("packed", k).bitwiseAND(F.col("low")).cast("int"))
    same = lambda k, other: F.coalesce(window(k) == window(other), F.lit(False))
    repeated = F.filter("packed", lambda _, k: same(k, k + 1) | ((k > 0) & same(k, F.greatest(k - 1, F.lit(0)))))
    reach = lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - at, F.lit(WINDOW)))
    none = F.array().cast("array<bigint>")
    return (
        docs.withColumn("low", low)
        .withColumn("unique", F.size(F.array_distinct(windows)) == F.size(windows))
        .withColumn("packed", F.when(F.col("unique"), none).otherwise(F.sort_array(F.transform(windows, pack))))
        .withColumn("repeated", F.sort_array(F.transform(repeated, lambda p: p.bitwiseAND(F.col("low")))))
        .withColumn(
            "n_repeat_words", F.aggregate(F.transform("repeated", reach), F.lit(0).cast("long"), lambda a, x: a + x)
        )
        .drop("low", "unique", "packed", "repeated")
    )


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def with_a_word(lines: Column | str) -> Column:
    return F.filter(lines, lambda line: line.rlike(WORD))


def line_keys(lines: Column) -> Column:
    """Hashes of lines without regard to case, white space and the value of numbers in them.

    Numbers in a line without letters are what it says, so there they count.  Blank
    lines and those of digits only have no key: they are no boilerplate, however
    many documents hold them.
    """
    bare = F.transform(lines, lambda line: F.lower(F.regexp_replace(line, f"{SPACE}+", "")))
    alike = lambda line: F.when(line.rlike(r"\p{L}"), F.regexp_replace(line, "[0-9]+", "0")).otherwise(line)
    return F.transform(bare, lambda line: F.when(line.rlike("[^0-9]"), F.xxhash64(alike(line))))


def host_key(host: Column) -> Column:
    """The host as a value that is never null; documents without one share a host of their own."""
    return F.coalesce(F.concat(F.lit("="), host), F.lit(""))


def boilerplate_lines(
    docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """One row for each host that has boilerplate: ``host_key`` and ``boilerplate``, its line keys.

    A host has at most ``1 / max_share`` such lines for each line of its average document.
    """
    text = F.col("text")
    sketched = docs.select(
        host_key(F.col(host)).alias("host_key"),
        words_of(text).alias("words"),
        F.array_compact(F.array_distinct(line_keys(lines_of(text)))).alias("lines"),
    ).select("host_key", "words", "lines", windows_of("words").alias("windows"))
    # A text too short for a window is told apart by all its words.
    sketch = F.when(F.size("windows") > 0, F.xxhash64(F.array_min("windows"), F.array_max("windows"))).otherwise(
        F.xxhash64("words")
    )
    # The null line stands for the document itself, so one pass counts both.
    lines = sketched.select(
        "host_key",
        sketch.alias("sketch"),
        F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"),
    ).distinct()
    counts = lines.groupBy("host_key", "line").agg(F.count("*").alias("documents"))
    # Neither side filters on the line, so Spark counts once for both.
    own = F.when(F.col("line").isNull(), F.col("documents"))
    hosts = counts.groupBy("host_key").agg(F.max(own).alias("host_documents"))
    limit = F.greatest(F.lit(max_documents), max_share * F.col("host_documents"))
    return (
        counts.where(F.col("documents") > max_documents)
        .join(hosts, "host_key")
        .where(F.col("documents") > limit)
        .groupBy("host_key")
        .agg(F.collect_list("line").alias("boilerplate"))  # without the null line
        .where(F.size("boilerplate") > 0)
    )


def judge(docs: DataFrame, host: str = "source", min_words: int = MIN_WORDS, **limits) -> DataFrame:
    """``doc``, a struct of a document's columns, and ``quality``, a struct of what the rules found.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    five-word windows that occur twice), ``base_failed`` (too short or too
    repetitive), ``clean_text`` (without boilerplate lines; null stays null) and
    ``kept``.  A null or empty text has no words and fails.  Rows are kept one for one.
    """
    names = docs.columns
    # Saved, so that Spark knows its size before it plans the join and moves texts only if it is large.
    folder = work_dir(docs.sparkSession, "boilerplate")
    boilerplate_lines(docs, host, **limits).write.parquet(folder)
    flagged = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"))
        .withColumn("host_key", host_key(F.col("doc")[host]))
        .join(docs.sparkSession.read.parquet(folder), "host_key", "left")
        .withColumn("words", words_of(F.col("doc.text")))
        .withColumn("windows", windows_of("words"))
        .withColumn("lines", lines_of(F.col("doc.text")))
        .withColumn("worded", with_a_word("lines"))
        .withColumn("keys", line_keys(F.col("lines")))
    )
    flagged = with_repeated_words(flagged, "windows")
    text = F.col("doc.text")
    own = lambda _, i: ~F.coalesce(F.array_contains("boilerplate", F.get("keys", i)), F.lit(False))
    flagged = flagged.withColumn("changed", F.coalesce(F.arrays_overlap("keys", "boilerplate"), F.lit(False)))
    clean = F.when(F.col("changed"), F.array_join(F.filter("lines", own), "\n")).otherwise(text)
    measured = flagged.select(
        "doc",
        "changed",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        clean.alias("clean_text"),
    ).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    left = F.when(F.col("changed"), F.size(words_of(F.col("clean_text")))).otherwise(F.col("n_words"))
    quality = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text"]
    return measured.select(
        "doc",
        F.struct(*quality, (~F.col("base_failed") & (left >= min_words)).alias("kept")).alias("quality"),
    )


def apply_quality_rules(docs: DataFrame, **rules) -> DataFrame:
    """Documents with ``quality`` (see ``judge``), in place of a column of that name."""
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "quality"]
    return judge(docs, **rules).select(*kept, "quality")


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass, without their boilerplate lines; ``n_chars`` follows the text."""
    new = {"text": F.col("quality.clean_text"), "n_chars": F.length("quality.clean_text").cast("long")}
    row = F.struct(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    # Not a filter: that would be moved below the columns it reads and compute them a second time.
    return judge(docs, **rules).select(F.inline(F.when(F.col("quality.kept"), F.array(row))))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules find in every document, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    found = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_quality_rules(docs).select("doc_id", *[f"quality.{c}" for c in found])
