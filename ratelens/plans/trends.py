"""How prices and discounts move: cheapest price by snapshot, and discount by lead time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions import day_diff
from ratelens.operators.reshape import pivot_avg
from ratelens.plans.offers import enrich
from ratelens.schema import GROUP_KEYS
from ratelens.sources.tables import offers

STAY = ["hotel_name", "checkin_date", "days"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def price_history_of(df: DataFrame) -> DataFrame:
    """Per hotel and check-in date the cheapest price of every snapshot date, numbered from the earliest.

    ``discount_perc`` is the largest known discount among the rows at that
    price.  Rows without a price or a key are left out.
    """
    rows = enrich(df).dropna(subset=[*GROUP_KEYS, "discount_price"])
    cheapest = F.min(F.struct("discount_price", F.col("discount_perc").isNull().alias("unknown"), (-F.col("discount_perc")).alias("minus_perc")))
    prices = rows.groupBy(*GROUP_KEYS).agg(cheapest.alias("best"))
    by_snapshot = Window.partitionBy("hotel_name", "checkin_date").orderBy("snapshot_date")
    return prices.select(
        "hotel_name", "checkin_date", "snapshot_date", F.row_number().over(by_snapshot).alias("position"),
        day_diff("checkin_date", "snapshot_date").alias("day_diff"),
        F.col("best.discount_price").alias("min_price"), (-F.col("best.minus_perc")).alias("discount_perc"),
    )


def lead_time_discounts_of(df: DataFrame) -> DataFrame:
    """Mean discount percent per lead time in days, one column per check-in weekday."""
    rows = enrich(df).dropna(subset=["day_diff", "discount_perc"])
    table = pivot_avg(rows, "day_diff", "week_day", "discount_perc", WEEKDAYS)
    return table.withColumnsRenamed({day: day.lower() for day in WEEKDAYS})


def stay_prices_of(df: DataFrame) -> DataFrame:
    """The lowest price of every stay (hotel, check-in date, nights) on every snapshot date.

    Rows without a key or a price above 0 are left out.
    """
    rows = df.dropna(subset=[*STAY, "snapshot_date"]).where("discount_price > 0")
    return rows.groupBy(*STAY, "snapshot_date").agg(F.min("discount_price").alias("price"))


def price_drops_of(prices: DataFrame) -> DataFrame:
    """Snapshot dates on which a stay costs less than on every earlier one, from ``stay_prices_of``."""
    earlier = Window.partitionBy(*STAY).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    return prices.withColumn("previous_low", F.min("price").over(earlier)).where("price < previous_low")


# ---- jobs -------------------------------------------------------------------

def offer_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest price and its discount per hotel and check-in date, snapshot by snapshot."""
    return price_history_of(offers(spark, folder))


def lead_time_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Mean discount percent by days before check-in and check-in weekday."""
    return lead_time_discounts_of(offers(spark, folder))


def price_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Every time a stay became cheaper than on all earlier snapshot dates."""
    return price_drops_of(stay_prices_of(offers(spark, folder)))


# ---- reference SQL (DuckDB) ---------------------------------------------------

OFFER_PRICE_HISTORY_SQL = """
WITH e AS (
  SELECT hotel_name, checkin_date, snapshot_date, discount_price,
         CASE WHEN original_price <> 0 THEN (original_price - discount_price) / original_price * 100 END AS perc
  FROM hotel_offers
  WHERE hotel_name IS NOT NULL AND checkin_date IS NOT NULL AND snapshot_date IS NOT NULL AND discount_price IS NOT NULL
), low AS (
  SELECT hotel_name, checkin_date, snapshot_date, min(discount_price) AS min_price FROM e GROUP BY ALL
)
SELECT hotel_name, checkin_date, snapshot_date,
       CAST(row_number() OVER (PARTITION BY hotel_name, checkin_date ORDER BY snapshot_date) AS INTEGER) AS position,
       CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff, min_price,
       (SELECT max(perc) FROM e WHERE e.hotel_name = low.hotel_name AND e.checkin_date = low.checkin_date
          AND e.snapshot_date = low.snapshot_date AND e.discount_price = low.min_price) AS discount_perc
FROM low
"""

_DAY_COLUMNS = ", ".join(f"avg(perc) FILTER (WHERE day = '{day}') AS {day.lower()}" for day in WEEKDAYS)
LEAD_TIME_DISCOUNTS_SQL = f"""
SELECT day_diff, {_DAY_COLUMNS}
FROM (SELECT CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff, dayname(checkin_date) AS day,
             CASE WHEN original_price <> 0 THEN (original_price - discount_price) / original_price * 100 END AS perc
      FROM hotel_offers)
WHERE day_diff IS NOT NULL AND perc IS NOT NULL GROUP BY day_diff
"""

PRICE_DROPS_SQL = """
WITH p AS (
  SELECT hotel_name, checkin_date, days, snapshot_date, min(discount_price) AS price FROM hotel_offers
  WHERE hotel_name IS NOT NULL AND checkin_date IS NOT NULL AND days IS NOT NULL AND snapshot_date IS NOT NULL
    AND discount_price > 0
  GROUP BY ALL
)
SELECT a.hotel_name, a.checkin_date, a.days, a.snapshot_date, a.price, min(b.price) AS previous_low
FROM p a JOIN p b ON a.hotel_name = b.hotel_name AND a.checkin_date = b.checkin_date AND a.days = b.days
  AND b.snapshot_date < a.snapshot_date
GROUP BY ALL HAVING a.price < min(b.price)
"""
