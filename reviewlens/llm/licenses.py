"""Licence notices in documents, by a trained paragraph classifier.

Paragraphs are split into words; hashed words, pairs and triples of words feed a
multinomial logistic regression that is trained on notices of each licence family,
each with some words left out in turn, and on ordinary paragraphs of the corpus as
the unknown class.  How sure the model must be is set on ordinary paragraphs that it
did not learn from.  A prediction counts only if the paragraph holds enough words of one of
the family's notices, those that only this family uses among them.

A paragraph is a line, or neighbouring lines over which a notice is wrapped.  One without
any telling word is no notice: it names no licence and is too far from every template.

Everything runs as DataFrame expressions and Spark's own models.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Customary notices of each family, as they stand in files and on web pages.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL v3.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Released under the GNU AGPL v3.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "EPL-2.0": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related rights to this work (CC0).",
        "Released into the public domain under CC0 1.0.",
    ),
}
#: How source files name a licence by its identifier, which begins like the family's name.
TAG = "SPDX-License-Identifier: "
UNKNOWN = "unknown"
#: Words in notices that most texts have.
COMMON = frozenset("a all and any are as be by following for has in into is it may not of on or or that the this to under use with work".split())
#: Copies of each notice with words left out.
VARIANTS = 24
FEATURES = 1 << 12
#: Part of ordinary paragraphs that may pass as a licence before templates are compared.
FALSE_RATE = 0.0005
#: Part of a notice's words that a paragraph must hold.
OVERLAP = 0.7
#: Lines over which a notice may be wrapped.
WRAPPED_LINES = 8


def notices_of(family: str) -> list[str]:
    return [*NOTICES[family], TAG + family]


def plain_words(notice: str) -> set[str]:
    return set(re.findall("[a-z0-9]+", notice.lower()))


def own_words(family: str, notice: str) -> list[str]:
    """The words of a notice that no other family's notices have."""
    others = {word for other in NOTICES if other != family for n in notices_of(other) for word in plain_words(n)}
    return sorted(plain_words(notice) - others)


def telling_words() -> str:
    """A pattern for words of which every paragraph that holds enough of a notice has at least one.

    They are the longest uncommon words of each notice, one more than may be missing, and all
    forms of the word licence, by which notices of other families are found.
    """
    common = lambda word: word.isdigit() or word in COMMON
    telling = {"licen[cs]\\w*"}
    for notice in (n for family in NOTICES for n in notices_of(family)):
        words = sorted(plain_words(notice), key=lambda w: (common(w), -len(w), w))
        telling.update(words[: int((1 - OVERLAP) * len(words) + 1e-9) + 1])
    return f"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(telling))})(?![a-z0-9])"


def words_of(paragraph: Column) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``paragraph`` and its ``words``; paragraphs without words are left out."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    return lines.withColumn("words", words_of(F.col("paragraph"))).where(F.size("words") > 0)


def templates(spark: SparkSession) -> DataFrame:
    rows = [
        (number, family, notice, own_words(family, notice))
        for number, family in enumerate(NOTICES, 1)
        for notice in notices_of(family)
    ]
    notices = spark.createDataFrame(rows, "number int, family string, notice string, own array<string>")
    return notices.withColumn("words", words_of(F.col("notice"))).coalesce(1)


def overlap(words: Column, notice: Column) -> Column:
    """The part of a notice's distinct words that stand in a paragraph."""
    return F.size(F.array_intersect(words, notice)) / F.size(F.array_distinct(notice))


def wrapped_paragraphs(docs: DataFrame) -> DataFrame:
    """Neighbouring lines that hold enough of a notice together, though none does alone.

    Columns as in ``paragraphs_of``, and ``last``, the last line.  Of the stretches
    around a telling word, the one that holds most of a notice in the fewest lines is taken.
    """
    known = F.broadcast(templates(docs.sparkSession).agg(F.collect_list("words").alias("notices")))
    # The words are the single item of a list, so that they are split once and not for each notice.
    most = lambda words: F.array_max(F.transform("notices", lambda notice: overlap(words, notice)))
    closest = lambda lines: F.get(F.transform(F.array(words_of(F.array_join(lines, "\n"))), most), F.lit(0))
    telling, reach = telling_words(), WRAPPED_LINES - 1
    spots = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(telling))
    start = lambda i: F.greatest(i - reach, F.lit(0))
    near = lambda i: F.struct(
        i.alias("spot"), start(i).alias("first"), F.slice("lines", start(i) + 1, F.lit(2 * reach + 1)).alias("near")
    )
    around = (
        docs.where(F.col("text").rlike(telling))
        .select("doc_id", F.monotonically_increasing_id().alias("row"), F.split("text", "\n").alias("lines"))
        .select("doc_id", "row", F.inline(F.transform(spots, near)))
        .join(known)
        .where(closest(F.col("near")) >= OVERLAP)
    )
    stretches = (
        around.withColumn("line", F.explode(F.sequence("first", "spot")))
        .withColumn("last", F.explode(F.sequence("spot", F.least(F.col("line") + reach, F.col("first") + F.size("near") - 1))))
        .where("last > line")
        .withColumn("lines", F.slice("near", F.col("line") - F.col("first") + 1, F.col("last") - F.col("line") + 1))
        .where(F.forall("lines", lambda line: line.rlike(r"[\p{L}\p{N}]")))
        .withColumn("held", closest(F.col("lines")))
        .where(F.col("held") >= OVERLAP)
        .where(~F.exists("lines", lambda line: closest(F.array(line)) >= OVERLAP))
    )
    best = F.max_by(F.struct("line", "last", "lines"), F.struct("held", F.col("line") - F.col("last"), "line"))
    return (
        stretches.groupBy("doc_id", "row", "spot")
        .agg(best.alias("best"))
        .select("doc_id", "row", "best.line", "best.last", F.array_join("best.lines", "\n").alias("paragraph"))
        .distinct()
        .drop("row")
        .withColumn("words", words_of(F.col("paragraph")))
    )


def featurizer() -> PipelineModel:
    grams = [NGram(n=n, inputCol="words", outputCol=f"grams_{n}") for n in (1, 2, 3)]
    hashed = [HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams_{n}", outputCol=f"counts_{n}") for n in (1, 2, 3)]
    return PipelineModel([*grams, *hashed, VectorAssembler(inputCols=[h.getOutputCol() for h in hashed], outputCol="features")])


def train_classifier(lines: DataFrame, wrapped: DataFrame, paragraphs: int) -> tuple[PipelineModel, float]:
    """The fitted classifier, and the probability from which a family is believed.

    It learns from the notices and from all ``lines`` (paragraphs with a telling word, the only
    ones that it will see) that hold none.  ``wrapped`` has the notices that run over several
    lines, and ``paragraphs`` is the number of all paragraphs.
    """
    notices = templates(lines.sparkSession)
    left_out = lambda word, i: F.pmod(F.xxhash64(word, i, "variant"), F.lit(10)) != 0
    licensed = notices.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))).select(
        F.when(F.col("variant") == 0, F.col("words")).otherwise(F.filter("words", left_out)).alias("words"),
        F.col("number").cast("double").alias("label"),
        F.lit(1).cast("long").alias("count"),
        F.lit(True).alias("learns"),
    )
    known = notices.agg(F.collect_list("words").alias("notices"))
    # The lines of a wrapped notice are not ordinary text, nor is what follows its opening.
    owned = wrapped.select(F.col("doc_id").alias("owner"), F.col("line").alias("opening"), "last")
    part = (F.col("doc_id") == F.col("owner")) & F.col("line").between(F.col("opening"), F.col("last") + WRAPPED_LINES)
    ordinary = cut_lineage(
        lines.join(owned, part, "left_anti")
        .groupBy("words", (F.pmod(F.xxhash64("doc_id", "line"), F.lit(3)) != 0).alias("learns"))
        .count()
        .join(F.broadcast(known))
        .where(~F.exists("notices", lambda notice: overlap(F.col("words"), notice) >= OVERLAP))
        .select("words", F.lit(0.0).alias("label"), "count", "learns")
    )
    # Ordinary text weighs as much as all notices, however much of it there is.
    share = licensed.count() / max(1, ordinary.agg(F.sum("count")).first()[0] or 0)
    weight = F.when(F.col("label") == 0, F.col("count") * share).otherwise(1.0)
    rows = featurizer().transform(licensed.union(ordinary)).select("features", "label", "count", "learns", weight.alias("weight")).cache()
    model = LogisticRegression(regParam=0.001, maxIter=30, family="multinomial", weightCol="weight").fit(rows.where("learns"))
    sure = 1 - F.get(vector_to_array("probability"), F.lit(0))
    held_out = rows.where("not learns")
    # Paragraphs without a telling word never pass, but count among those that may.
    may_pass = FALSE_RATE * paragraphs / 3 / max(1, held_out.agg(F.sum("count")).first()[0] or 0)
    doubt = model.transform(held_out).agg(F.percentile(sure, F.lit(max(0.0, 1 - may_pass)), F.col("count"))).first()[0]
    rows.unpersist()
    return PipelineModel([featurizer(), model]), max(0.5, doubt or 0.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licence notices of documents, one row each.

    ``doc_id``, ``line`` (the first), ``family``, ``probability`` (that the paragraph is a licence
    at all), ``overlap`` (with the family's closest notice) and ``paragraph``.  The
    family is ``unknown`` where the model is sure of a licence but no notice of the
    predicted family confirms it.  Null and empty texts have no notices.
    """
    telling = telling_words()
    lines = cut_lineage(paragraphs_of(docs.where(F.col("text").rlike(telling))).where(F.col("paragraph").rlike(telling)))
    wrapped = cut_lineage(wrapped_paragraphs(docs))
    worded = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[\p{L}\p{N}]")))
    paragraphs = docs.where("text is not null").agg(F.sum(worded)).first()[0] or 0
    classifier, cutoff = train_classifier(lines, wrapped, paragraphs)
    predicted = classifier.transform(lines.withColumn("last", F.col("line")).unionByName(wrapped)).select(
        "doc_id", "line", "last", "paragraph", "words",
        F.col("prediction").cast("int").alias("number"),
        (1 - F.get(vector_to_array("probability"), F.lit(0))).alias("probability"),
    ).where((F.col("number") > 0) & (F.col("probability") >= cutoff))
    families = templates(docs.sparkSession).groupBy("number", "family").agg(F.collect_list(F.struct("words", "own")).alias("notices"))
    named = lambda own: 2 * F.size(F.array_intersect("words", own)) >= F.size(own)
    held = lambda notice: F.when(named(notice["own"]), overlap(F.col("words"), notice["words"])).otherwise(0.0)
    closest = F.array_max(F.transform("notices", held))
    # A part of a notice does not count beside the notice, nor does a stretch beside one that holds more.
    place = F.struct("overlap", (F.col("line") - F.col("last")).alias("less"), "line", "last")
    better = lambda other: (
        (other["less"] < 0)
        & (other["line"] <= F.col("last"))
        & (other["last"] >= F.col("line"))
        & (other["overlap"] >= OVERLAP)
        & (other > place)
    )
    single = (F.col("line") == F.col("last")) & (F.col("overlap") >= OVERLAP)
    return (
        predicted.join(F.broadcast(families), "number")
        .withColumn("overlap", closest)
        .withColumn("all", F.collect_list(place).over(Window.partitionBy("doc_id")))
        .where(single | ~F.exists("all", better))
        .select(
            "doc_id", "line",
            F.when(F.col("overlap") >= OVERLAP, F.col("family")).otherwise(UNKNOWN).alias("family"),
            "probability", "overlap", "paragraph",
        )
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
