"""Price and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_diff(original: str | Column, discounted: str | Column) -> Column:
    """Discount amount: list price minus discounted price."""
    return _col(original) - _col(discounted)


def discount_perc(diff: str | Column, original: str | Column) -> Column:
    """Discount as a percentage of the list price, unrounded; NULL for a zero price."""
    return F.try_divide(_col(diff), _col(original)) * F.lit(100)


def cast_numeric(col: str | Column, dtype: str, strict: bool = True) -> Column:
    """Convert text to a number; junk raises under ``strict``, else becomes NULL."""
    c = _col(col)
    return c.cast(dtype) if strict else c.try_cast(dtype)


def as_decimal_text(col: str | Column) -> Column:
    """A whole number as plain decimal text, which orders by code point (1000 < 999)."""
    return _col(col).cast("string")


def iso_date(col: str | Column) -> Column:
    """A date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(_col(col), "yyyy-MM-dd")


def combo_key(date: str | Column, code: str | Column) -> Column:
    """Matrix column label: ISO date, underscore, code, e.g. ``2026-04-11_3``.

    ``concat`` keeps a NULL part visible as a NULL label, where ``concat_ws``
    would hide it.
    """
    return F.concat(iso_date(date), F.lit("_"), _col(code).cast("string"))
