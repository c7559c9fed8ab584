"""Physical plans: native expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import os

import pytest

from reviewlens.plans import cleaning, explore

from .conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orphan_scan_reads_only_needed_columns(spark):
    text = plan(explore.orphan_reviews(spark, os.path.join(data_root(), "sf0.01")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    review_scan = [s for s in schemas if "reviewerID" in s][0]
    assert "reviewText" not in review_scan and "summary" not in review_scan
    assert "IsNotNull(asin)" in text


def test_join_filters_null_keys_in_the_scan(spark):
    text = plan(cleaning.enrich_reviews(spark, os.path.join(data_root(), "sf0.01")))
    assert "PushedFilters: [IsNotNull(asin)]" in text
