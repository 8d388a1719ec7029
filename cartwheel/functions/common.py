"""Small column expressions: identifiers, date ranges and exact money maths."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal, any letter case, nothing before or after.
UUID_PATTERN = (r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-"
                r"[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z")

# The main export period: June to December 2022, as a half-open range.
PERIOD_START = dt.datetime(2022, 6, 1)
PERIOD_END = dt.datetime(2023, 1, 1)


def is_uuid(col: Column) -> Column:
    return col.rlike(UUID_PATTERN)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.datetime):
        return value.date() if value is not None else None
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_in_range(col: Column, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """``start <= col < end`` on a timestamp; either bound may be open.

    A plain range on the raw column reaches the Parquet scan as pushed
    filters, unlike tests on ``year()``/``month()``.
    """
    cond = col.isNotNull()
    if start is not None:
        cond = cond & (col >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (col < F.lit(end).cast("timestamp_ntz"))
    return cond


def on_dates(col: Column, first=None, last=None) -> Column:
    """Timestamp falls on a calendar date in ``[first, last]`` (inclusive)."""
    first, last = as_date(first), as_date(last)
    start = dt.datetime.combine(first, dt.time()) if first else None
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time()) if last else None
    return ts_in_range(col, start, end)


def in_period(col: Column) -> Column:
    return ts_in_range(col, PERIOD_START, PERIOD_END)


def money(col: Column) -> Column:
    """Sums of whole-unit amounts as ``decimal(38,2)``."""
    return col.cast("decimal(38,2)")


def mean_half_up(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero, exactly.

    ``total`` is a sum of whole numbers. Decimal division would first round to
    the scale Spark picks and then round again; instead the integer quotient
    of ``2 * 10^places * |total| + count`` by ``2 * count`` rounds once.
    Null when ``count`` is 0 or null.
    """
    whole = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    num = F.abs(whole) * F.lit(2 * 10 ** places).cast("decimal(38,0)") + n
    den = n * F.lit(2).cast("decimal(38,0)")
    # (num - num % den) / den is an exact integer, so the division loses nothing.
    quotient = ((num - num % den) / den).cast("decimal(38,0)")
    signed = F.when(whole < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    return F.when(count > 0, (signed * unit).cast(f"decimal(38,{places})"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
