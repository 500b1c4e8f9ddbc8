"""Column expressions: dates, prices and repeatable hashes."""

from ratelens.functions.dates import day_diff, parse_dates, weekday_name
from ratelens.functions.hashing import seeded_hash, unit_interval
from ratelens.functions.prices import (
    as_decimal_text,
    cast_numeric,
    combo_key,
    discount_diff,
    discount_perc,
    iso_date,
)

__all__ = [
    "as_decimal_text", "cast_numeric", "combo_key", "day_diff", "discount_diff",
    "discount_perc", "iso_date", "parse_dates", "seeded_hash", "unit_interval",
    "weekday_name",
]
