"""Cleaned inputs shared by the jobs, restricted to a date range when given.

Cleaning compares every copy of an id, so an id is judged on all of its rows
even when only some fall in the requested dates: the range first selects the
ids that have a row on those dates (a pushed-down scan filter plus a
semi-join), then all rows of those ids are deduplicated, then the range is
applied to the result. A daily refresh therefore never deduplicates the
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.common import on_dates
from cartwheel.operators.baskets import line_items, with_basket, with_items
from cartwheel.operators.cleaning import dedupe_exact, lower_ids
from cartwheel.sources.exports import BOOKINGS, CLICKS, CUSTOMERS, PRODUCTS, read_export


def _cleaned(raw: DataFrame, key: str, time_col: str, first, last) -> DataFrame:
    if first is None and last is None:
        return dedupe_exact(raw, key)
    in_range = on_dates(F.col(time_col), first, last)
    ids = raw.where(in_range).select(key)
    subset = raw.join(ids, key, "left_semi")
    return dedupe_exact(subset, key).where(in_range)


def bookings(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Cleaned bookings: lower-case ids, exact copies once, conflicting ids dropped."""
    raw = lower_ids(read_export(spark, root, BOOKINGS), "booking_id", "session_id")
    return _cleaned(raw, "booking_id", "created_at", first, last)


def clicks(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Cleaned clicks: lower-case ids, exact copies once, conflicting ids dropped."""
    raw = lower_ids(read_export(spark, root, CLICKS), "event_id", "session_id")
    return _cleaned(raw, "event_id", "event_time", first, last)


def bookings_with_items(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Cleaned bookings plus ``basket`` (canonical text) and ``items`` (typed
    elements, null when the basket yields no lines) and ``n_lines``."""
    df = with_items(with_basket(bookings(spark, root, first, last)))
    return df.withColumn("n_lines", F.coalesce(F.size("items"), F.lit(0)))


def lines(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The line-item view over cleaned bookings."""
    return line_items(with_basket(bookings(spark, root, first, last)), "basket")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_export(spark, root, PRODUCTS)


def customers(spark: SparkSession, root: str) -> DataFrame:
    return read_export(spark, root, CUSTOMERS)
