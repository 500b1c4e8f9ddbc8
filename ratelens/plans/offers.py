"""Offer enrichment, counts, best offers and per-hotel top discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions import day_diff, discount_diff, discount_perc, weekday_name
from ratelens.operators import relational as rel
from ratelens.schema import OFFER_COLUMNS, OFFERS_SCHEMA
from ratelens.session import output_dir
from ratelens.sources.csv_files import read_written_csv, save_csv
from ratelens.sources.tables import offers

ENRICHED_SCHEMA = T.StructType(
    OFFERS_SCHEMA.fields
    + [
        T.StructField("day_diff", T.IntegerType()),
        T.StructField("week_day", T.StringType()),
        T.StructField("discount_diff", T.LongType()),
        T.StructField("discount_perc", T.DoubleType()),
    ]
)


def enrich(df: DataFrame) -> DataFrame:
    """Append lead time, check-in weekday, discount amount and discount percent.

    Every row is kept; a derived value is NULL when an input it uses is NULL,
    and the percent is NULL for a zero list price.
    """
    with_diff = df.withColumns(
        {
            "day_diff": day_diff("checkin_date", "snapshot_date"),
            "week_day": weekday_name("checkin_date"),
            "discount_diff": discount_diff("original_price", "discount_price"),
        }
    )
    return with_diff.withColumn("discount_perc", discount_perc("discount_diff", "original_price"))


# Reference SQL (DuckDB) for the enrichment.
ENRICH_OFFERS_SQL = """
SELECT *,
       CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff,
       dayname(checkin_date) AS week_day,
       original_price - discount_price AS discount_diff,
       CASE WHEN original_price = 0 THEN NULL
            ELSE (original_price - discount_price) / original_price * 100 END AS discount_perc
FROM hotel_offers
"""


def enrich_offers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Enrich every offer, save the result as CSV in place of earlier output, and return what was saved.

    ``out`` is the output folder; by default all runs of a session share one
    below the checkpoint folder.
    """
    saved = save_csv(enrich(offers(spark, folder)), out or output_dir(spark, "enriched_offers"))
    return read_written_csv(spark, saved, ENRICHED_SCHEMA)


def write_offers_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save the offers as CSV in place of earlier output, and return what was saved; ``out`` as in ``enrich_offers``."""
    saved = save_csv(offers(spark, folder).select(*OFFER_COLUMNS), out or output_dir(spark, "offers_csv"))
    return read_written_csv(spark, saved, OFFERS_SCHEMA)


WRITE_OFFERS_CSV_SQL = "SELECT * FROM hotel_offers"


def offer_counts_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Offer rows per hotel name as stored; the NULL name counts 0."""
    return rel.count_by_key(offers(spark, folder), "hotel_name")


OFFER_COUNTS_BY_HOTEL_SQL = (
    "SELECT hotel_name, count(hotel_name) AS offer_count FROM hotel_offers GROUP BY hotel_name"
)


def offer_counts_by_checkin_date(spark: SparkSession, folder: str) -> DataFrame:
    """Offer rows per check-in date; the NULL date counts 0."""
    return rel.count_by_key(offers(spark, folder), "checkin_date")


OFFER_COUNTS_BY_CHECKIN_DATE_SQL = (
    "SELECT checkin_date, count(checkin_date) AS offer_count FROM hotel_offers GROUP BY checkin_date"
)


def distinct_discount_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every discount code value that occurs, odd codes and NULL included."""
    return rel.distinct_values(offers(spark, folder), "discount_code")


DISTINCT_DISCOUNT_CODES_SQL = "SELECT DISTINCT discount_code FROM hotel_offers"


def best_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer group the largest discount and the code giving it."""
    return rel.best_offers(enrich(offers(spark, folder)))


# Reference SQL (DuckDB) for best offers: rank rows of a group by discount,
# then by code with NULL codes last, and keep complete winners.
BEST_OFFERS_SQL = """
WITH e AS (
  SELECT snapshot_date, checkin_date, hotel_name, discount_code,
         original_price - discount_price AS discount_diff
  FROM hotel_offers
  WHERE snapshot_date IS NOT NULL AND checkin_date IS NOT NULL AND hotel_name IS NOT NULL
    AND original_price - discount_price IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, checkin_date, hotel_name
                               ORDER BY discount_diff DESC, discount_code ASC NULLS LAST) AS rn
  FROM e
)
SELECT snapshot_date, checkin_date, hotel_name,
       CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff,
       dayname(checkin_date) AS week_day, discount_code, discount_diff
FROM r WHERE rn = 1 AND discount_code IS NOT NULL
"""


_TOP_ROW_COLUMNS = ["snapshot_date", "checkin_date", "discount_code", "hotel_name", "day_diff", "week_day", "discount_diff"]


def hotel_top_discount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every offer row carrying its hotel's largest discount amount, ties included."""
    enriched = enrich(offers(spark, folder)).select(*_TOP_ROW_COLUMNS)
    return rel.max_rows_per_group(enriched, "hotel_name", "discount_diff")


def hotel_top_discount_rows_text(spark: SparkSession, folder: str) -> DataFrame:
    """As hotel_top_discount_rows, comparing discount amounts as decimal text."""
    enriched = enrich(offers(spark, folder)).select(*_TOP_ROW_COLUMNS)
    return rel.max_rows_per_group(enriched, "hotel_name", "discount_diff", as_text=True)


def _top_rows_sql(cmp: str) -> str:
    return f"""
WITH e AS (
  SELECT snapshot_date, checkin_date, discount_code, hotel_name,
         CAST(checkin_date - snapshot_date AS INTEGER) AS day_diff,
         dayname(checkin_date) AS week_day,
         original_price - discount_price AS discount_diff
  FROM hotel_offers
), m AS (
  SELECT hotel_name AS h, max({cmp}) AS top FROM e
  WHERE hotel_name IS NOT NULL AND discount_diff IS NOT NULL GROUP BY hotel_name
)
SELECT e.snapshot_date, e.checkin_date, e.discount_code, e.hotel_name, e.day_diff, e.week_day, e.discount_diff
FROM e LEFT JOIN m ON e.hotel_name = m.h
WHERE e.hotel_name IS NULL OR e.discount_diff IS NULL OR {cmp.replace('discount_diff', 'e.discount_diff')} = m.top
"""


# Reference SQL (DuckDB) for the per-hotel top-discount rows, by number and by text.
HOTEL_TOP_DISCOUNT_ROWS_SQL = _top_rows_sql("discount_diff")
HOTEL_TOP_DISCOUNT_ROWS_TEXT_SQL = _top_rows_sql("CAST(discount_diff AS VARCHAR)")


def complete_top_rows(enriched_top: DataFrame) -> DataFrame:
    """Top-discount rows usable as training data: complete keys and a code of 1 to 4."""
    cond = F.col("discount_code").isin(1, 2, 3, 4)
    for c in ("snapshot_date", "checkin_date", "hotel_name"):
        cond = cond & F.col(c).isNotNull()
    return enriched_top.where(cond)
