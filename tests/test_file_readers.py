"""File readers: JSON-lines review and metadata files (plain and gzipped) and
headerless rating files."""

from __future__ import annotations

import gzip
import os

import pytest


def _write(path: str, lines: list[str], gz: bool = False) -> None:
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_read_reviews_plain_and_gzip(spark, scratch):
    from reviewlens.sources.review_json import read_reviews

    # Made-up review records for the test, one of them malformed.
    good = '{"reviewerID": "A1", "asin": "B1", "helpful": [0, 0], "overall": 5.0, "unixReviewTime": 1390694400}'
    os.makedirs(os.path.join(scratch, "r"))
    _write(os.path.join(scratch, "r", "a.json"), [good, '{"reviewerID": "A2", "asin": "B'])
    _write(os.path.join(scratch, "r", "b.json.gz"), [good.replace("A1", "A3")], gz=True)
    rows = sorted(read_reviews(spark, os.path.join(scratch, "r")).collect(), key=lambda r: r.reviewerID)
    assert [r.reviewerID for r in rows] == ["A1", "A3"]
    assert rows[0].helpful == "[0,0]" and rows[0].overall == 5.0


def test_read_metadata_loose_json(spark, scratch):
    from reviewlens.sources.review_json import read_metadata

    # Made-up product records for the test.
    _write(os.path.join(scratch, "m.json"), ["{'asin': 'b', 'categories': [['X', 'Y']]}", "not json", "{'title': 'x'}"])
    rows = read_metadata(spark, os.path.join(scratch, "m.json")).collect()
    assert [(r.asin, r.categories) for r in rows] == [("b", '[["X","Y"]]')]
