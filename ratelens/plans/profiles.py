"""Price-profile matrix: cheapest prices of the busiest hotels by (check-in date, code)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions import combo_key
from ratelens.operators import relational as rel
from ratelens.operators.reshape import complete_grid, fill_missing
from ratelens.schema import OFFER_COLUMNS, VALID_CODES
from ratelens.session import checkpoint_root, new_run_dir
from ratelens.sources.csv_files import read_written_csv, write_matrix_csv
from ratelens.sources.tables import offers

TOP_HOTELS = 150
TOP_DATES = 40


def top_hotels_of(df: DataFrame, k: int = TOP_HOTELS) -> DataFrame:
    """Hotels with the most offer rows: hotel_name, offer_count, rank."""
    return rel.top_by_count(df, "hotel_name", k)


def top_dates_of(df: DataFrame, k: int = TOP_DATES) -> DataFrame:
    """Check-in dates with the most offer rows over the whole table."""
    return rel.top_by_count(df, "checkin_date", k)


def top_rows_of(df: DataFrame, hotels: int = TOP_HOTELS, dates: int = TOP_DATES) -> DataFrame:
    """Rows of the top hotels on the top check-in dates."""
    return rel.semi_join_keys(df, hotel_name=top_hotels_of(df, hotels), checkin_date=top_dates_of(df, dates))


def cells_of(top_rows: DataFrame, as_text: bool = False) -> DataFrame:
    """Lowest discount price per (hotel, check-in date, code)."""
    return rel.min_per_group(
        top_rows, ["hotel_name", "checkin_date", "discount_code"], "discount_price", "min_price", as_text=as_text
    )


def grid_of(df: DataFrame, top_dates: DataFrame, codes=VALID_CODES) -> DataFrame:
    """Every top date paired with every valid code that occurs, with its matrix label."""
    present = df.where(F.col("discount_code").isin(*codes)).select("discount_code").distinct()
    pairs = top_dates.select(
        "checkin_date", F.explode(F.array(*[F.lit(c) for c in codes])).alias("discount_code")
    )
    pairs = pairs.join(F.broadcast(present), "discount_code", "left_semi")
    return pairs.select("checkin_date", "discount_code", combo_key("checkin_date", "discount_code").alias("combo"))


def aggregates_of(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows per hotel, rows per check-in date and the cheapest price per (hotel, date, code), from one pass over the offers."""
    checkpoint_root(df.sparkSession)
    cells = df.groupBy("hotel_name", "checkin_date", "discount_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("discount_price").alias("min_price")
    ).checkpoint()
    hotels, dates = (cells.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("n").alias("offer_count")) for key in ("hotel_name", "checkin_date"))
    return hotels, dates, cells.drop("n")


def labelled_cells_of(
    hotel_counts: DataFrame, date_counts: DataFrame, cell_mins: DataFrame, hotels: int = TOP_HOTELS, dates: int = TOP_DATES
) -> DataFrame:
    """Cheapest prices of the top hotels on the top dates with their matrix label: hotel_name, combo, min_price.

    ``hotel_counts`` (hotel_name, offer_count) and ``date_counts``
    (checkin_date, offer_count) count non-NULL keys; ``cell_mins`` holds the
    cheapest price of every (hotel_name, checkin_date, discount_code),
    NULL keys included.
    """
    def top(counts: DataFrame, key: str, k: int) -> DataFrame:
        ordering = [F.col("offer_count").desc(), F.col(key).asc()]
        return counts.where(F.col(key).isNotNull() & (F.col("offer_count") > 0)).orderBy(*ordering).limit(k)

    top_dates = top(date_counts, "checkin_date", dates)
    cells = rel.semi_join_keys(cell_mins.where(F.col("min_price").isNotNull()), hotel_name=top(hotel_counts, "hotel_name", hotels))
    grid = grid_of(cell_mins, top_dates)
    return cells.join(F.broadcast(grid), ["checkin_date", "discount_code"]).select("hotel_name", "combo", "min_price")


def scaled_cells_of(labelled: DataFrame) -> DataFrame:
    """Labelled cells with prices scaled to 0..100 over one global range."""
    rng = rel.global_range(labelled, "min_price")
    lo, hi = rng.getField("lo"), rng.getField("hi")
    price = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("min_price") - lo) / (hi - lo) * F.lit(100))
    return labelled.select("hotel_name", "combo", price.cast("double").alias("price"))


def matrix_from_aggregates(
    hotel_counts: DataFrame, date_counts: DataFrame, cell_mins: DataFrame, hotels: int = TOP_HOTELS, dates: int = TOP_DATES
) -> DataFrame:
    """Long matrix (hotel_name, combo, value): scaled price, or -1 where the cell is absent."""
    cells = scaled_cells_of(labelled_cells_of(hotel_counts, date_counts, cell_mins, hotels, dates))
    return complete_grid(cells, "hotel_name", "combo", "price", fill=-1.0)


def matrix_of(df: DataFrame, hotels: int = TOP_HOTELS, dates: int = TOP_DATES) -> DataFrame:
    """The long matrix of a table of offers."""
    return matrix_from_aggregates(*aggregates_of(df), hotels, dates)


# ---- jobs -------------------------------------------------------------------

def top_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The 150 hotels with the most offer rows."""
    return top_hotels_of(offers(spark, folder))


def top_checkin_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The 40 check-in dates with the most offer rows."""
    return top_dates_of(offers(spark, folder))


def top_hotel_date_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offer rows of the top hotels on the top dates, all ten columns."""
    return top_rows_of(offers(spark, folder)).select(*OFFER_COLUMNS)


def cheapest_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest discount price per cell among the top hotels and dates."""
    return cells_of(top_rows_of(offers(spark, folder)))


def cheapest_cells_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest cells when prices compare as text."""
    return cells_of(top_rows_of(offers(spark, folder)), as_text=True)


def checkin_code_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Top dates x valid codes with their matrix labels."""
    df = offers(spark, folder)
    return grid_of(df, top_dates_of(df))


def price_profile_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled cells with prices scaled to 0..100."""
    return scaled_cells_of(labelled_cells_of(*aggregates_of(offers(spark, folder))))


def cell_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """The price range that scales the matrix, and the number of cells."""
    cells = labelled_cells_of(*aggregates_of(offers(spark, folder)))
    return cells.agg(
        F.min("min_price").alias("min_price"), F.max("min_price").alias("max_price"), F.count(F.lit(1)).alias("cells")
    )


def price_profile_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised hotel x (date, code) matrix in long form; the wide form is saved as CSV.

    The wide CSV has hotel_name first and one column per label in label
    order.  The labelled cells (at most 150 x 160) are computed once and
    cached; the wide matrix is their pivot with -1 for absent cells, and the
    long form returned is read back from the saved file.
    """
    labelled = labelled_cells_of(*aggregates_of(offers(spark, folder))).persist()
    stats = labelled.agg(F.min("min_price").alias("lo"), F.max("min_price").alias("hi"),
                         F.sort_array(F.collect_set("combo")).alias("labels")).first()
    labels = list(stats["labels"] or [])
    lo, hi = stats["lo"], stats["hi"]
    price = F.lit(0.0) if lo == hi else (F.col("min_price") - F.lit(lo)) / F.lit(hi - lo) * F.lit(100)
    scaled = labelled.select("hotel_name", "combo", price.cast("double").alias("price"))
    wide = fill_missing(scaled.groupBy("hotel_name").pivot("combo", labels).agg(F.first("price")))
    out = new_run_dir(spark, "price_profile_matrix")
    write_matrix_csv(wide, "hotel_name", labels, out)
    labelled.unpersist()
    if not labels:
        return spark.createDataFrame([], "hotel_name string, combo string, value double")
    schema = T.StructType(
        [T.StructField("hotel_name", T.StringType())] + [T.StructField(lbl, T.DoubleType()) for lbl in labels]
    )
    saved = read_written_csv(spark, out, schema)
    return saved.unpivot("hotel_name", labels, "combo", "value")


# ---- reference SQL (DuckDB) ---------------------------------------------------

_TOP_HOTELS_CTE = """top_h AS (
  SELECT hotel_name, count(*) AS offer_count FROM hotel_offers WHERE hotel_name IS NOT NULL
  GROUP BY hotel_name ORDER BY offer_count DESC, hotel_name LIMIT 150
)"""
_TOP_DATES_CTE = """top_d AS (
  SELECT checkin_date, count(*) AS offer_count FROM hotel_offers WHERE checkin_date IS NOT NULL
  GROUP BY checkin_date ORDER BY offer_count DESC, checkin_date LIMIT 40
)"""
_CELLS_CTE = """cells AS (
  SELECT hotel_name, checkin_date, discount_code, min(discount_price) AS min_price
  FROM hotel_offers
  WHERE hotel_name IN (SELECT hotel_name FROM top_h) AND checkin_date IN (SELECT checkin_date FROM top_d)
  GROUP BY hotel_name, checkin_date, discount_code
)"""
_GRID_CTE = """grid AS (
  SELECT d.checkin_date, c.discount_code,
         strftime(d.checkin_date, '%Y-%m-%d') || '_' || CAST(c.discount_code AS VARCHAR) AS combo
  FROM top_d d, (SELECT DISTINCT discount_code FROM hotel_offers WHERE discount_code IN (1, 2, 3, 4)) c
)"""
_SCALED_CTE = """lab AS (
  SELECT c.hotel_name, g.combo, c.min_price FROM cells c JOIN grid g USING (checkin_date, discount_code)
  WHERE c.discount_code IN (1, 2, 3, 4) AND c.min_price IS NOT NULL
), rng AS (SELECT min(min_price) AS lo, max(min_price) AS hi FROM lab),
scaled AS (
  SELECT hotel_name, combo,
         CASE WHEN hi = lo THEN 0.0 ELSE (min_price - lo) / (hi - lo) * 100 END AS price
  FROM lab, rng
)"""

TOP_HOTELS_SQL = f"""
WITH {_TOP_HOTELS_CTE}
SELECT hotel_name, offer_count, CAST(row_number() OVER (ORDER BY offer_count DESC, hotel_name) AS INTEGER) AS rank
FROM top_h
"""
TOP_CHECKIN_DATES_SQL = f"""
WITH {_TOP_DATES_CTE}
SELECT checkin_date, offer_count, CAST(row_number() OVER (ORDER BY offer_count DESC, checkin_date) AS INTEGER) AS rank
FROM top_d
"""
TOP_HOTEL_DATE_OFFERS_SQL = f"""
WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}
SELECT * FROM hotel_offers
WHERE hotel_name IN (SELECT hotel_name FROM top_h) AND checkin_date IN (SELECT checkin_date FROM top_d)
"""
CHEAPEST_CELLS_SQL = f"WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}, {_CELLS_CTE} SELECT * FROM cells"
CHEAPEST_CELLS_TEXT_SQL = f"""
WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}
SELECT hotel_name, checkin_date, discount_code, CAST(min(CAST(discount_price AS VARCHAR)) AS BIGINT) AS min_price
FROM hotel_offers
WHERE hotel_name IN (SELECT hotel_name FROM top_h) AND checkin_date IN (SELECT checkin_date FROM top_d)
GROUP BY hotel_name, checkin_date, discount_code
"""
CHECKIN_CODE_GRID_SQL = f"WITH {_TOP_DATES_CTE}, {_GRID_CTE} SELECT checkin_date, discount_code, combo FROM grid"
PRICE_PROFILE_CELLS_SQL = f"""
WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}, {_CELLS_CTE}, {_GRID_CTE}, {_SCALED_CTE}
SELECT hotel_name, combo, price FROM scaled
"""
CELL_PRICE_RANGE_SQL = f"""
WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}, {_CELLS_CTE}
SELECT min(min_price) AS min_price, max(min_price) AS max_price, count(*) AS cells
FROM cells WHERE discount_code IN (1, 2, 3, 4) AND min_price IS NOT NULL
"""
PRICE_PROFILE_MATRIX_SQL = f"""
WITH {_TOP_HOTELS_CTE}, {_TOP_DATES_CTE}, {_CELLS_CTE}, {_GRID_CTE}, {_SCALED_CTE}
SELECT h.hotel_name, l.combo, coalesce(s.price, -1.0) AS value
FROM (SELECT DISTINCT hotel_name FROM scaled) h
CROSS JOIN (SELECT DISTINCT combo FROM scaled) l
LEFT JOIN scaled s ON s.hotel_name = h.hotel_name AND s.combo = l.combo
"""

