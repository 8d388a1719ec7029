"""Erasing customers who ask for it, while sales figures stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans.quality import require_empty
from cartwheel.session import run_id, warehouse_root
from cartwheel.sources.exports import BOOKINGS, CLICKS, CUSTOMERS, export_path, read_export
from cartwheel.sources.warehouse import DAILY_CUSTOMER, read_table, replace_dates

PERSONAL = ["customer_id", "session_id", "shipment_location_lat", "shipment_location_long"]     # of a booking


def _blanked(rows: DataFrame, columns: list[str], found) -> DataFrame:
    return rows.select(*[F.when(~found, rows[c]).alias(c) if c in columns else rows[c] for c in rows.columns])


def erase_from_mart(spark: SparkSession, ids: DataFrame, warehouse: str) -> None:
    """Delete the customers' rows from the customer mart; only dates that hold any are rewritten."""
    mart = read_table(spark, warehouse, DAILY_CUSTOMER.name)
    days = [r[0] for r in mart.join(ids, "customer_id", "left_semi").select("sales_date").distinct().collect()]
    if days:
        kept = mart.where(F.col("sales_date").isin(days)).join(ids, "customer_id", "left_anti")
        replace_dates(spark, kept, warehouse, DAILY_CUSTOMER.name, days)


def erase_customers(spark: SparkSession, root: str, customer_ids: DataFrame, out: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """Write customers, bookings and clicks without the given customers; return what changed per table.

    ``customer_ids`` has one column. The customers' own rows go. Their
    bookings stay, without customer, session and place of delivery, and the
    clicks of those sessions stay without the session (compared in any letter
    case). Their rows in the customer mart are deleted too.

    The three tables are written as exports to ``out``, a new folder (by
    default under ``<warehouse>/erased``); jobs that use it as their ``root``
    see the erased state, and erasing there again changes nothing. The exports
    in ``root``, and replaced files of the mart
    (:func:`cartwheel.sources.published.replaced_loads`), still hold the
    customers until their owner deletes them.
    """
    warehouse = warehouse_root(spark, warehouse)
    out = out or f"{warehouse}/erased/{run_id()}"
    ids = customer_ids.toDF("customer_id").where("customer_id IS NOT NULL").distinct()
    before = {name: read_export(spark, root, name) for name in (CUSTOMERS, BOOKINGS, CLICKS)}
    customers, bookings, clicks = before.values()
    asked = ids.select(F.col("customer_id").alias("_asked"))
    sessions = (bookings.join(ids, "customer_id", "left_semi").where("session_id IS NOT NULL")
                .select(F.lower("session_id").alias("_asked")).distinct())
    found = F.col("_asked").isNotNull()
    erased = {
        CUSTOMERS: customers.join(ids, "customer_id", "left_anti").select(*customers.columns),
        BOOKINGS: _blanked(bookings.join(asked, bookings["customer_id"] == F.col("_asked"), "left").select(*bookings.columns, "_asked"),
                           PERSONAL, found).drop("_asked"),
        CLICKS: _blanked(clicks.join(sessions, F.lower(clicks["session_id"]) == F.col("_asked"), "left").select(*clicks.columns, "_asked"),
                         ["session_id"], found).drop("_asked")}
    report = []
    for name, blanked in ((CUSTOMERS, None), (BOOKINGS, "customer_id"), (CLICKS, "session_id")):
        erased[name].write.parquet(export_path(out, name))
        # A changed row is one that lost this value.
        count = [F.count(F.lit(1)), F.count(blanked) if blanked else F.lit(0)]
        (rows, values), (rows_after, values_after) = (df.agg(*count).first() for df in (before[name], read_export(spark, out, name)))
        report.append((name, rows, rows - rows_after, values - values_after, rows_after))
    erase_from_mart(spark, ids, warehouse)
    written = {name: read_export(spark, out, name) for name in (CUSTOMERS, BOOKINGS)} | {
        DAILY_CUSTOMER.name: read_table(spark, warehouse, DAILY_CUSTOMER.name)}
    for name, rows in written.items():
        require_empty(rows.join(ids, "customer_id", "left_semi").select("customer_id").limit(10), f"erased customers left in {name}")
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_deleted bigint, rows_changed bigint, rows_after bigint")
