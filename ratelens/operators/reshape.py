"""Long-to-wide and wide-to-long reshaping of price matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_avg(df: DataFrame, index: str, column: str, value: str, labels: Sequence[str]) -> DataFrame:
    """Long to wide, averaging duplicate cells; ``labels`` are the known column values."""
    return df.groupBy(index).pivot(column, list(labels)).agg(F.avg(value))


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str, labels: Sequence[str]) -> DataFrame:
    """Long to wide without aggregating: a second row for one cell fails the job.

    Rows whose ``column`` is not among ``labels`` are left out.
    """
    def cells(label: str) -> Column:
        return F.when(F.col(column) == label, F.struct(value))

    wide = df.where(F.col(column).isin(*labels)).groupBy(*index).agg(
        F.greatest(F.lit(0), *[F.count(cells(label)) for label in labels]).alias("_most"),
        *[F.max(cells(label)).getField(value).alias(label) for label in labels],
    )
    # A filter, unlike a column, is never pruned away.
    where = F.concat_ws(", ", *[F.col(c).cast("string") for c in index])
    repeated = F.raise_error(F.concat(F.lit("more than one value in a cell of row "), where)).cast("boolean")
    return wide.where(F.when(F.col("_most") > 1, repeated).otherwise(F.lit(True))).drop("_most")


def fill_missing(df: DataFrame, value: float = -1.0) -> DataFrame:
    """Mark absent numeric cells with ``value``."""
    return df.na.fill(value)


def complete_grid(cells: DataFrame, row_key: str, col_key: str, value: str, fill: float = -1.0) -> DataFrame:
    """Long matrix over every occurring row key and column key, ``fill`` where a cell is absent.

    The column keys are gathered into one sorted array (callers bound their
    number) and exploded per row key, so no cross join is planned.
    """
    labels = cells.agg(F.sort_array(F.collect_set(col_key)).alias("_labels")).scalar()
    grid = cells.select(row_key).distinct().select(row_key, F.explode(labels).alias(col_key))
    joined = grid.join(cells.select(row_key, col_key, value), [row_key, col_key], "left")
    return joined.select(row_key, col_key, F.coalesce(F.col(value), F.lit(fill)).cast("double").alias("value"))


def matrix_vectors(long: DataFrame, row_key: str, col_key: str, value: str = "value") -> DataFrame:
    """One array per row key holding its values in column-key order."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(col_key).alias("k"), F.col(value).alias("v"))))
    return long.groupBy(row_key).agg(F.transform(ordered, lambda s: s["v"]).alias("vector"))
