"""Stored-table scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, location: str, format: str = "parquet", **options) -> DataFrame:
    """Full scan of a stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.format(format).options(**options).load(location)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
