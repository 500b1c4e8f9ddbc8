"""Approximate offer statistics for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import sketches
from ratelens.plans.offers import enrich
from ratelens.sources.tables import offers


def approx_top_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The 150 busiest hotels with counts off by at most about 0.01% of the rows."""
    return top_hotels_of(offers(spark, folder))


def top_hotels_of(df: DataFrame) -> DataFrame:
    return sketches.heavy_hitters(df, "hotel_name", 150)


def approx_distinct_hotels_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct hotels offering each check-in date."""
    est = sketches.distinct_per_group(offers(spark, folder), "checkin_date", "hotel_name")
    return est.select("checkin_date", F.col("est").alias("est_hotels"))


def approx_discount_perc_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and median of each hotel's discount percent."""
    q = sketches.quantiles_per_group(enrich(offers(spark, folder)), "hotel_name", "discount_perc")
    return q.select("hotel_name", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
