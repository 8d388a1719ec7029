"""Market-basket analysis over successful orders.

A transaction is the set of distinct product ids on the lines of a cleaned
'Success' booking (baskets that yield lines, see
:mod:`cartwheel.operators.baskets`).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.cleaning import lower_ids
from cartwheel.operators.graph import bipartite_components, pagerank
from cartwheel.operators.ranking import rank_within_groups
from cartwheel.plans import inputs


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """(booking_id, items): distinct non-null products of each successful order."""
    df = inputs.bookings_with_items(spark, root).where(F.col("payment_status") == "Success")
    items = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda x: x["product_id"]),
                                                   lambda p: p.isNotNull())))
    return df.select("booking_id", items.alias("items")).where(F.size("items") > 0)


def _item_orders(tx: DataFrame) -> DataFrame:
    return tx.select("booking_id", F.explode("items").alias("product_id"))


def basket_pair_counts(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift.

    A pair can only reach ``min_orders`` if both products do, so products
    below it are dropped before pairs are formed; pairs then come from a
    join of each order's remaining products on the order id.
    """
    tx = transactions(spark, root).persist()
    n = tx.count()
    item_orders = _item_orders(tx)
    counts = item_orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    frequent = counts.where(F.col("_orders") >= min_orders)
    kept = item_orders.join(frequent.select("product_id"), "product_id")
    a = kept.select("booking_id", F.col("product_id").alias("product_a"))
    b = kept.select("booking_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "booking_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    ca = frequent.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("_na"))
    cb = frequent.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("_nb"))
    out = pairs.join(ca, "product_a").join(cb, "product_b")
    support = F.col("orders_together") / F.lit(float(n))
    lift = support / ((F.col("_na") / F.lit(float(n))) * (F.col("_nb") / F.lit(float(n))))
    return out.select("product_a", "product_b", "orders_together", support.cast("double").alias("support"),
                      lift.cast("double").alias("lift"))


def _fpgrowth(spark: SparkSession, root: str, min_support: float, min_confidence: float):
    tx = transactions(spark, root)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(tx)
    return model


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.001) -> DataFrame:
    """All product sets in at least ``min_support`` of successful orders (FP-Growth)."""
    model = _fpgrowth(spark, root, min_support, 0.0)
    fi = model.freqItemsets
    return fi.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                     F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("frequency"))


def association_rules(spark: SparkSession, root: str, min_support: float = 0.001,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> consequent from the frequent itemsets, with confidence and lift."""
    model = _fpgrowth(spark, root, min_support, min_confidence)
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
                        F.col("consequent")[0].cast("bigint").alias("consequent"),
                        F.col("confidence").cast("double"), F.col("lift").cast("double"),
                        F.col("support").cast("double"))


def product_copurchase_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Products ranked by PageRank on the co-purchase graph."""
    tx = transactions(spark, root)
    item_orders = _item_orders(tx)
    nodes = item_orders.select(F.col("product_id").alias("node")).distinct()
    a = item_orders.select("booking_id", F.col("product_id").alias("src"))
    b = item_orders.select("booking_id", F.col("product_id").alias("dst"))
    edges = (a.join(b, "booking_id").where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = pagerank(nodes, edges, damping)
    ranked = rank_within_groups(ranks, [], [F.desc("score"), F.asc("node")], "_r", "_n")
    return ranked.select(F.col("node").alias("product_id"), F.col("score").cast("double"),
                         F.col("_r").cast("int").alias("rank"))


def shared_device_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked through shared devices, directly or in chains."""
    links = lower_ids(inputs.customers(spark, root), "device_id").select("customer_id", "device_id")
    labels = bipartite_components(links, "customer_id", "device_id")
    members = labels.join(links.where(F.col("device_id").isNotNull()).select("customer_id", "device_id").distinct(),
                          "customer_id")
    groups = members.groupBy("label").agg(F.count_distinct("customer_id").alias("group_size"),
                                          F.count_distinct("device_id").alias("devices"))
    return (labels.join(groups.where(F.col("group_size") >= 2), "label")
            .select("customer_id", F.col("label").alias("group_id"), "group_size", "devices"))
