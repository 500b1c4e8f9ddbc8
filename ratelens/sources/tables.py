"""Named parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def offers(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled hotel price offers."""
    return read_table(spark, folder, "hotel_offers")
