"""Column names and types of the offer data."""

from __future__ import annotations

from pyspark.sql import types as T

# Header of a crawl export, in field order, and our column name for each field.
FEED_HEADER = [
    "Snapshot ID", "Snapshot Date", "Checkin Date", "Days", "Original Price",
    "Discount Price", "Discount Code", "Available Rooms", "Hotel Name", "Hotel Stars",
]
OFFER_COLUMNS = [
    "snapshot_id", "snapshot_date", "checkin_date", "days", "original_price",
    "discount_price", "discount_code", "available_rooms", "hotel_name", "hotel_stars",
]

OFFERS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("checkin_date", T.DateType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("original_price", T.LongType()),
    T.StructField("discount_price", T.LongType()),
    T.StructField("discount_code", T.IntegerType()),
    T.StructField("available_rooms", T.IntegerType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("hotel_stars", T.IntegerType()),
])

ENRICHED_COLUMNS = OFFER_COLUMNS + ["day_diff", "week_day", "discount_diff", "discount_perc"]

# Discount codes a crawler is expected to deliver.
VALID_CODES = (1, 2, 3, 4)

# Offer group: one crawl snapshot of one hotel for one check-in date.
GROUP_KEYS = ["snapshot_date", "checkin_date", "hotel_name"]

# Coded features of the discount-code classifiers.
CODE_FEATURES = ["snapshot_code", "checkin_code", "hotel_code", "weekday_code", "day_diff"]


def snake_case(header: str) -> str:
    """'Snapshot ID' -> 'snapshot_id'."""
    return "_".join(header.strip().lower().split())
