"""Approximate aggregates: cheap enough to run over the whole history.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). The sketches
are mergeable, so daily sketches can be stored and combined for any period;
at lgK 14 the relative standard error is about 0.8%, and small sets are kept
as exact coupon lists, so small counts come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.plans import inputs
from cartwheel.functions.literals import json_kind, with_canonical

HLL_LG_K = 14


def approx_distinct(col: str):
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))).cast("bigint")


def approx_daily_distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sessions per day and traffic source; exact event counts."""
    df = inputs.clicks(spark, root).where(F.col("event_time").isNotNull())
    return (df.groupBy(F.to_date("event_time").alias("event_date"),
                       F.coalesce(F.col("traffic_source"), F.lit("Unknown")).alias("traffic_source"))
            .agg(F.coalesce(approx_distinct("session_id"), F.lit(0)).alias("approx_sessions"),
                 F.count(F.lit(1)).alias("events")))


def approx_customer_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct products each customer bought successfully."""
    lines = inputs.lines(spark, root).where((F.col("payment_status") == "Success") &
                                            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("customer_id").agg(F.count_distinct("booking_id").alias("orders"),
                                            approx_distinct("product_id").alias("approx_products"))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful order value per day.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the data.
    """
    df = inputs.bookings(spark, root).where((F.col("payment_status") == "Success") &
                                           F.col("total_amount").isNotNull() & F.col("created_at").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(F.to_date("created_at").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("sales_date", "orders", *[F.col("_q")[i].cast("bigint").alias(n)
                                                for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Most-added products from cart events (heavy hitters).

    Counting per product combines map-side, so each task sends at most one
    partial count per product; the top k are then taken without a full sort.
    The counts are exact, which is within any heavy-hitter error bound.
    """
    carts = inputs.clicks(spark, root).where(F.col("event_name") == "ADD_TO_CART")
    carts, canon = with_canonical(carts, "event_metadata", "payload"), F.col("payload")
    v = F.try_parse_json(F.when(json_kind(canon) == "object", canon))
    pid = F.try_variant_get(v, "$.product_id", "variant")
    pid_ok = F.schema_of_variant(pid).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    ids = carts.select(F.when(pid_ok, F.try_variant_get(pid, "$", "bigint")).alias("product_id")) \
        .where(F.col("product_id").isNotNull())
    counts = ids.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), F.asc("product_id")).limit(k)

