"""Counting, top lists, semi-joins and per-group extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions import as_decimal_text, day_diff, weekday_name


def count_by_key(df: DataFrame, key: str, out: str = "offer_count") -> DataFrame:
    """Rows per key value.  Counts non-NULL keys only, so the NULL group gets 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(out))


def top_by_count(df: DataFrame, key: str, k: int, out: str = "offer_count", rank: str = "rank") -> DataFrame:
    """The ``k`` non-NULL key values with the most rows, ties to the smaller value.

    Partial aggregation shrinks each task's rows to one per key before the
    shuffle; the top-k runs as ``TakeOrderedAndProject``, and the final
    numbering touches at most ``k`` rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    ordering = [F.col(out).desc(), F.col(key).asc()]
    top = counts.orderBy(*ordering).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def semi_join_keys(df: DataFrame, **key_sets: DataFrame) -> DataFrame:
    """Keep rows whose value in each named column occurs in the matching key table.

    Key tables are broadcast, so pass only bounded lists such as top-k results.
    """
    cols = df.columns
    for col, keys in key_sets.items():
        df = df.join(F.broadcast(keys.select(col).distinct()), col, "left_semi")
    return df.select(*cols)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def min_per_group(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "min_price", as_text: bool = False
) -> DataFrame:
    """Lowest non-NULL ``value`` per group; NULL when the group has none.

    With ``as_text`` values compare as plain decimal text, the way a source
    that types every column as a string compares them (1000 sorts before 999).
    """
    if as_text:
        agg = F.min(as_decimal_text(value)).cast(df.schema[value].dataType)
    else:
        agg = F.min(value)
    return df.groupBy(*keys).agg(agg.alias(out))


def global_range(df: DataFrame, col: str) -> Column:
    """Table-wide (lo, hi) of ``col`` as a scalar-subquery struct column."""
    return df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "discount_diff",
    code: str = "discount_code",
) -> DataFrame:
    """Arg-max: per group the largest non-NULL ``value`` and the code of a row holding it.

    Among tied rows the smallest code wins, NULL codes last.  Groups with a
    NULL key, no value or a NULL chosen code are dropped.
    """
    rows = df.where(F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if not (isinstance(df.schema[value].dataType, integral) and isinstance(df.schema[code].dataType, integral)):
        # Other value types: the general, sort-based max over a struct.
        best = F.max(
            F.struct(
                F.col(value).alias("v"),
                F.col(code).isNotNull().alias("has_code"),
                (-F.col(code).cast("long")).alias("neg_code"),
            )
        )
        agg = rows.groupBy(*keys).agg(best.alias("_best"))
        return agg.select(
            *keys,
            (-F.col("_best.neg_code")).cast(df.schema[code].dataType).alias(code),
            F.col("_best.v").alias(value),
        ).where(F.col(code).isNotNull())
    # A max over a struct forces a sort-based aggregate.  Instead the value and
    # a 33-bit tie-break (has a code, then the smaller code) are packed into
    # one exact integer decimal, value * 2^33 + tie, whose max is a plain
    # fixed-width aggregate: hash-based, combined map-side before the shuffle.
    # The group's max value, taken alongside, unpacks the winning tie-break.
    shift = F.lit(2**33).cast("decimal(11,0)")
    code_col = F.col(code).cast("long")
    tie = F.when(F.col(code).isNull(), F.lit(0)).otherwise(F.lit(2**32 + 2**31 - 1) - code_col)
    packed = F.col(value).cast("decimal(20,0)") * shift + tie.cast("decimal(11,0)")
    agg = rows.groupBy(*keys).agg(F.max(value).alias("_v"), F.max(packed).alias("_packed"))
    tie_won = (F.col("_packed") - F.col("_v").cast("decimal(20,0)") * shift).cast("long")
    return agg.select(
        *keys,
        F.when(tie_won >= F.lit(2**32), F.lit(2**32 + 2**31 - 1) - tie_won)
        .cast(df.schema[code].dataType)
        .alias(code),
        F.col("_v").cast(df.schema[value].dataType).alias(value),
    ).where(F.col(code).isNotNull())


def best_offers(enriched: DataFrame) -> DataFrame:
    """The best offer of every (snapshot, check-in, hotel) group, with its lead time and weekday."""
    keys = ["snapshot_date", "checkin_date", "hotel_name"]
    best = best_per_group(enriched, keys)
    return best.select(
        *keys,
        day_diff("checkin_date", "snapshot_date").alias("day_diff"),
        weekday_name("checkin_date").alias("week_day"),
        "discount_code",
        "discount_diff",
    )


def max_rows_per_group(df: DataFrame, key: str, value: str, as_text: bool = False) -> DataFrame:
    """Every row carrying its group's largest ``value``, ties included.

    This is the anti-join "no row of the same group has a larger value",
    computed as an aggregate joined back instead of a quadratic self-join.
    Rows with a NULL key or value compare with nothing and are kept.  The
    per-group maxima are one row per key; adaptive execution broadcasts them
    when they are small and splits a hot key's partition otherwise.
    """
    cmp = as_decimal_text(value) if as_text else F.col(value)
    tops = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.max(cmp).alias("_top"))
    )
    joined = df.join(tops, key, "left")
    kept = joined.where(F.col(key).isNull() | F.col(value).isNull() | (cmp == F.col("_top")))
    return kept.select(*df.columns)
