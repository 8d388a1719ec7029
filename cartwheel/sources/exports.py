"""The four raw exports of the shop, and headered CSV files.

The exports arrive as Parquet files named after the export:
``bookings`` (the transactions), ``click_stream``, ``product_catalog`` and
``shop_customers``. Jobs take the folder holding them as ``root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BOOKINGS = "bookings"
CLICKS = "click_stream"
PRODUCTS = "product_catalog"
CUSTOMERS = "shop_customers"
EXPORTS = (PRODUCTS, CUSTOMERS, BOOKINGS, CLICKS)

# Columns of the exports, for files that don't carry types.
EXPORT_DDL = {
    PRODUCTS: "id bigint, gender string, masterCategory string, subCategory string, articleType string, baseColour string, "
              "season string, year int, usage string, productDisplayName string",
    CUSTOMERS: "customer_id bigint, first_name string, last_name string, username string, email string, gender string, "
               "birthdate date, device_type string, device_id string, device_version string, "
               "home_location_lat decimal(18,15), home_location_long decimal(18,15), home_location string, "
               "home_country string, first_join_date date",
    BOOKINGS: "created_at timestamp_ntz, customer_id bigint, booking_id string, session_id string, product_metadata string, "
              "payment_method string, payment_status string, promo_amount bigint, promo_code string, shipment_fee bigint, "
              "shipment_date_limit timestamp_ntz, shipment_location_lat decimal(18,15), shipment_location_long decimal(18,15), "
              "total_amount bigint",
    CLICKS: "session_id string, event_name string, event_time timestamp_ntz, event_id string, traffic_source string, "
            "event_metadata string",
}


def export_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one export; filters and projections reach the Parquet reader."""
    return spark.read.parquet(export_path(root, name))


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's 0-based position in table order (file order, then row).

    Row indexes come from the Parquet reader; per-file offsets come from a
    small per-file count, so no global sort is needed.
    """
    df = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = files.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(F.lit(0)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (df.join(F.broadcast(offsets.select("_file", "_offset")), "_file")
            .withColumn("_position", F.col("_offset") + F.col("_row")).drop("_file", "_row", "_offset"))


# Given to the CSV reader as its null text, so that only missing cells are null.
NO_CELL_TEXT = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType,
             null_values: tuple[str, ...] = ()) -> DataFrame:
    """Read a headered CSV whose cells may hold quoted JSON.

    Quotes inside cells are escaped by doubling, as spreadsheet tools and
    pandas write them, so the escape character is the quote itself. Columns
    resolve by header name, not position; an empty cell is null, a
    quoted empty one is empty text. ``null_values`` lists further texts that
    mean null in text columns.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", True).option("enforceSchema", False)
              .option("nullValue", NO_CELL_TEXT).option("mode", "FAILFAST"))
    header = reader.csv(path).columns
    types = {f.name: f.dataType for f in schema}
    in_file_order = StructType([StructField(c, types.get(c, StringType())) for c in header])
    df = reader.schema(in_file_order).csv(path).select(*schema.names)
    extra = [v for v in null_values if v]
    if extra:
        string_cols = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
        df = df.select(*[
            F.when(F.col(c).isin(extra), None).otherwise(F.col(c)).alias(c) if c in string_cols else F.col(c)
            for c in df.columns])
    return df


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headered CSV folder with no index column.

    Cells holding quotes, commas or line breaks are quoted, and inner quotes
    doubled, so JSON text reads back unchanged with :func:`read_csv`. Empty
    strings are written as ``""`` so that they stay distinct from nulls.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", "")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
    return path
