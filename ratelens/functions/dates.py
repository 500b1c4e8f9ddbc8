"""Date expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_diff(checkin: str | Column, snapshot: str | Column) -> Column:
    """Whole days from snapshot to check-in; negative when the snapshot is later."""
    c, s = _col(checkin), _col(snapshot)
    return F.datediff(c, s)


def weekday_name(col: str | Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(_col(col), "EEEE")


def parse_dates(col: str | Column, formats: Sequence[str], strict: bool = True) -> Column:
    """Parse text with the first of ``formats`` that fits, giving a date.

    A date-only pattern rejects text with a time of day, so list both forms
    when the data mixes them.  With ``strict`` a non-empty value that fits no
    format raises an error; otherwise it becomes NULL.
    """
    c = _col(col)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats]).cast(DateType())
    if not strict:
        return parsed
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast(DateType())
    )
