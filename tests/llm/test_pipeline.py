"""The whole corpus pipeline on small invented tables."""

from __future__ import annotations


import corpus_pipeline

from .test_corpus_operators import make_rows, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Copies, repeated rows, nulls, empty and long texts, and personal data made up for the test."""
    rows = [r[:5] for r in make_rows()] + [(k, prose(k, 200), "en", None, 1) for k in range(500, 540)]
    rows.append((600, prose(600, 80) + " write to jo@mail.example now", "en", "s1", 1))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert "text" not in found.columns and "doc_id" in found.columns
    again = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    kept = {r["doc_id"] for r in found.collect()}
    assert kept and kept <= {r[0] for r in rows} and not kept & {32 + 2, 35, 36}  # null, empty and blank texts


def test_pipeline_stages_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
