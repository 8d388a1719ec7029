"""Reports over orders: baskets, payments, promotions, products and customers.

Unless a job says otherwise it reads cleaned bookings (lower-case ids, exact
copies once, conflicting ids dropped) and counts each order once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.common import mean_half_up, money, ratio
from cartwheel.operators.baskets import basket_elements, basket_size, line_revenue, with_basket
from cartwheel.operators.cleaning import lower_ids
from cartwheel.operators.dims import customer_attributes, product_attributes, unambiguous
from cartwheel.operators.following import with_next
from cartwheel.operators.ranking import ntile_of, rank_within_groups
from cartwheel.plans import inputs
from cartwheel.sources.exports import BOOKINGS, read_export


def _status(value: str):
    return F.col("payment_status") == value


def _success():
    return _status("Success")


# -- line items and baskets -------------------------------------------------

def booking_line_items(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The line-item view: one row per basket element with typed fields."""
    return inputs.lines(spark, root, first, last)


def basket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Number of elements in each cleaned booking's basket (null if unreadable)."""
    df = with_basket(inputs.bookings(spark, root))
    return df.select("booking_id", basket_size(F.col("basket")).cast("int").alias("basket_size"))


def max_basket_size(spark: SparkSession, root: str) -> DataFrame:
    """The largest readable basket over all booking rows (one row, maybe null)."""
    df = with_basket(read_export(spark, root, BOOKINGS))
    return df.agg(F.max(basket_size(F.col("basket"))).cast("int").alias("max_basket_size"))


def largest_baskets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k bookings with the most basket elements, ties by booking id.

    A top-k report: ``orderBy().limit()`` plans as a per-partition top-k
    followed by a merge of k rows per partition, never a full sort.
    """
    df = with_basket(inputs.bookings(spark, root)).withColumn("basket_size", basket_size(F.col("basket")))
    top = (df.where(F.col("basket_size").isNotNull())
           .orderBy(F.desc("basket_size"), F.asc("booking_id")).limit(k)
           .select("booking_id", "product_metadata", F.col("basket_size").cast("int").alias("basket_size")))
    w = Window.orderBy(F.desc("basket_size"), F.asc("booking_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "booking_id", "product_metadata",
                      "basket_size")


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per payment status and basket size."""
    df = with_basket(inputs.bookings(spark, root))
    return (df.groupBy("payment_status", basket_size(F.col("basket")).cast("int").alias("basket_size"))
            .agg(F.count(F.lit(1)).alias("orders")))


def preview_bookings(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n earliest raw booking rows; null times last, ties by id then row."""
    raw = read_export(spark, root, BOOKINGS)
    rest = [c for c in raw.columns if c not in ("created_at", "booking_id")]
    order = [F.asc_nulls_last("created_at"), F.asc_nulls_last("booking_id")] + \
            [F.asc_nulls_last(c) for c in rest]
    return raw.orderBy(*order).limit(n)


def booking_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose total differs from items + shipping - promotion."""
    df = with_basket(inputs.bookings(spark, root)).withColumn("_elems", basket_elements(F.col("basket")))
    df = df.where(F.col("_elems").isNotNull())

    def item_value(m):
        q = F.try_element_at(m, F.lit("quantity")).try_cast("decimal(38,6)")
        p = F.try_element_at(m, F.lit("item_price")).try_cast("decimal(38,6)")
        return F.coalesce(q * p, F.lit(0).cast("decimal(38,6)"))

    items = F.aggregate("_elems", F.lit(0).cast("decimal(38,6)"), lambda acc, m: acc + item_value(m))
    expected = (items + F.coalesce(F.col("shipment_fee"), F.lit(0)) - F.coalesce(F.col("promo_amount"), F.lit(0))) \
        .cast("decimal(38,2)")
    out = df.select("booking_id", "total_amount", expected.alias("expected_amount"))
    out = out.withColumn("difference", (F.col("total_amount") - F.col("expected_amount")).cast("decimal(38,2)"))
    return out.where(F.col("total_amount").isNull() | (F.col("difference") != 0))


# -- payments and promotions --------------------------------------------------

def payment_method_success(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Orders, successes, failures and success rate per payment method."""
    df = inputs.bookings(spark, root, first, last)
    agg = df.groupBy("payment_method").agg(F.count(F.lit(1)).alias("orders"),
                                           F.count_if(_success()).alias("successes"),
                                           F.count_if(_status("Failed")).alias("failures"))
    return agg.withColumn("success_rate", ratio(F.col("successes"), F.col("successes") + F.col("failures")))


def promo_code_performance(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Use, discount and revenue per promo code (no code as 'No_Promo')."""
    df = inputs.bookings(spark, root, first, last)
    ok = _success()
    agg = (df.groupBy(F.coalesce(F.col("promo_code"), F.lit("No_Promo")).alias("promo_code"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(ok).alias("successful_orders"),
                F.sum(F.when(ok, F.coalesce(F.col("promo_amount"), F.lit(0)))).alias("_discount"),
                F.sum(F.when(ok, F.col("total_amount"))).alias("_revenue")))
    discount = F.coalesce(F.col("_discount"), F.lit(0))
    return agg.select("promo_code", "orders", "successful_orders",
                      money(discount).alias("discount"),
                      money(F.coalesce(F.col("_revenue"), F.lit(0))).alias("revenue"),
                      mean_half_up(discount, F.col("successful_orders"), 2).alias("avg_discount"))


def device_payment_success(spark: SparkSession, root: str) -> DataFrame:
    """Payment success rate by the buyer's device type and version."""
    cols = ["device_type", "device_version"]
    dim = customer_attributes(inputs.customers(spark, root), cols, compare=cols)
    df = inputs.bookings(spark, root).join(dim, "customer_id", "left")
    agg = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("orders"),
                                F.count_if(_success()).alias("successes"),
                                F.count_if(_status("Failed")).alias("failures"))
    return agg.withColumn("success_rate", ratio(F.col("successes"), F.col("successes") + F.col("failures")))


def shipment_window_by_fee(spark: SparkSession, root: str) -> DataFrame:
    """Promised delivery window in days per shipping fee."""
    df = inputs.bookings(spark, root).where(F.col("created_at").isNotNull() &
                                           F.col("shipment_date_limit").isNotNull())
    days = F.expr("timestampdiff(MICROSECOND, created_at, shipment_date_limit)").cast("double") / 86_400_000_000.0
    df = df.withColumn("_days", days)
    return df.groupBy("shipment_fee").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("_days").alias("min_days"), F.avg("_days").alias("mean_days"), F.max("_days").alias("max_days"),
        (F.count_if(F.col("_days") > 7) / F.count(F.lit(1))).cast("double").alias("late_promise_share"))


# -- products -------------------------------------------------------------------

def _success_lines(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return inputs.lines(spark, root, first, last).where(_success() & F.col("product_id").isNotNull())


def top_products(spark: SparkSession, root: str, first=None, last=None, k: int = 10) -> DataFrame:
    """Best-selling products by revenue from successful orders (top k)."""
    agg = (_success_lines(spark, root, first, last).groupBy("product_id")
           .agg(F.sum(line_revenue(F.col("quantity"), F.col("item_price"))).alias("_revenue"),
                F.sum("quantity").cast("bigint").alias("quantity"),
                F.count_distinct("booking_id").alias("orders")))
    agg = agg.withColumn("revenue", F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(38,2)"))
    top = agg.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    names = product_attributes(inputs.products(spark, root)).select(
        F.col("id").alias("product_id"), F.col("productDisplayName").alias("product_name"))
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return (top.join(names, "product_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "product_name",
                    "revenue", "quantity", "orders"))


def _category(attrs: DataFrame) -> DataFrame:
    return attrs.select(F.col("id").alias("product_id"),
                        F.coalesce(F.col("masterCategory"), F.lit("Unknown")).alias("category"))


def category_performance(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Quantity, revenue, orders and revenue share per product category."""
    cats = _category(product_attributes(inputs.products(spark, root)))
    lines = _success_lines(spark, root, first, last).join(cats, "product_id", "left") \
        .withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown")))
    agg = lines.groupBy("category").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(line_revenue(F.col("quantity"), F.col("item_price"))), F.lit(0))
        .cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("booking_id").alias("total_orders"))
    # One row per category: the share is a window over a handful of rows.
    total = F.sum("total_revenue").over(Window.partitionBy(F.lit(0)))
    return agg.withColumn("share_of_revenue", ratio(F.col("total_revenue"), total))


def product_rank_within_category_monthly(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Top products by revenue within each category and month."""
    cats = _category(product_attributes(inputs.products(spark, root)))
    lines = _success_lines(spark, root).where(F.col("created_at").isNotNull()) \
        .join(cats, "product_id", "left") \
        .withColumn("category", F.coalesce(F.col("category"), F.lit("Unknown")))
    agg = (lines.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), "category", "product_id")
           .agg(F.coalesce(F.sum(line_revenue(F.col("quantity"), F.col("item_price"))), F.lit(0))
                .cast("decimal(38,2)").alias("revenue"),
                F.sum("quantity").cast("bigint").alias("quantity")))
    # After aggregation a (month, category) group holds at most one row per
    # catalog product, so a window per group stays small.
    w = Window.partitionBy("month", "category").orderBy(F.desc("revenue"), F.asc("product_id"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("month", "category", "rank", "product_id", "revenue", "quantity")


def unknown_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines naming products absent from the catalog, per product."""
    ids = inputs.products(spark, root).select(F.col("id").alias("product_id")).where(F.col("product_id").isNotNull())
    lines = inputs.lines(spark, root).where(F.col("product_id").isNotNull())
    unknown = lines.join(ids, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("booking_id").alias("bookings"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"))


def unsold_products(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Catalog products never bought in a successful order in the range."""
    attrs = unambiguous(inputs.products(spark, root), "id", ["masterCategory", "productDisplayName"])
    sold = _success_lines(spark, root, first, last).select(F.col("product_id").alias("id"))
    return (attrs.join(sold, "id", "left_anti")
            .select(F.col("id").alias("product_id"), F.col("masterCategory").alias("category"),
                    F.col("productDisplayName").alias("product_name")))


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per date: revenue and payment counts at line grain, order grain and product grain."""
    df = inputs.bookings_with_items(spark, root).where(F.col("created_at").isNotNull())
    zero = F.lit(0).cast("decimal(38,6)")
    basket_value = F.aggregate(F.coalesce(F.col("items"), F.array()).cast(
        "array<struct<product_id:bigint,quantity:int,item_price:decimal(18,2)>>"), zero,
        lambda acc, x: acc + F.coalesce(line_revenue(x["quantity"], x["item_price"]), zero))
    n = F.col("n_lines")
    paid = _success() | _status("Failed")
    agg = df.groupBy(F.to_date("created_at").alias("sales_date")).agg(
        F.sum(F.col("total_amount") * n).alias("_line_rev"),
        F.sum("total_amount").alias("_order_rev"),
        F.sum(F.when(_success(), F.col("total_amount"))).alias("_success_rev"),
        F.sum(F.when(_success(), basket_value)).alias("_product_rev"),
        F.count_if(n == 0).alias("empty_basket_orders"),
        F.sum(F.when(paid, n).otherwise(0)).cast("bigint").alias("line_payments"),
        F.count_if(paid).alias("order_payments"))

    def dec(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)")

    return agg.select("sales_date", dec("_line_rev").alias("line_revenue"), dec("_order_rev").alias("order_revenue"),
                      dec("_success_rev").alias("success_order_revenue"), dec("_product_rev").alias("product_revenue"),
                      "empty_basket_orders", "line_payments", "order_payments")


# -- customers ------------------------------------------------------------------

def _successful_orders(spark: SparkSession, root: str) -> DataFrame:
    return inputs.bookings(spark, root).where(_success() & F.col("customer_id").isNotNull())


def customers_without_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Registered customers who never placed an order."""
    dim = unambiguous(inputs.customers(spark, root), "customer_id", ["first_join_date"],
                      compare=["first_join_date"])
    buyers = read_export(spark, root, BOOKINGS).select("customer_id").where(F.col("customer_id").isNotNull())
    return dim.join(buyers, "customer_id", "left_anti")


def orphan_booking_customers(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose non-null customer is missing from the customer table."""
    raw = lower_ids(read_export(spark, root, BOOKINGS), "booking_id").select("booking_id", "customer_id") \
        .where(F.col("customer_id").isNotNull())
    known = inputs.customers(spark, root).select("customer_id").where(F.col("customer_id").isNotNull())
    return raw.join(known, "customer_id", "left_anti").select("booking_id", "customer_id").distinct()


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last order, orders, successful spend, average."""
    df = inputs.bookings(spark, root).where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    ok = _success()
    agg = df.groupBy("customer_id").agg(
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"), F.count_if(ok).alias("successful_orders"),
        F.sum(F.when(ok, F.col("total_amount"))).alias("_spent"))
    known = (inputs.customers(spark, root).select("customer_id").where(F.col("customer_id").isNotNull())
             .distinct().withColumn("known_customer", F.lit(True)))
    spent = F.coalesce(F.col("_spent"), F.lit(0))
    return (agg.join(known, "customer_id", "left")
            .select("customer_id", "first_order_at", "last_order_at", "orders", "successful_orders",
                    money(spent).alias("total_spent"),
                    mean_half_up(spent, F.col("successful_orders"), 2).alias("avg_order_value"),
                    F.coalesce(F.col("known_customer"), F.lit(False)).alias("known_customer")))


def customer_rfm_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintile scores of buying customers.

    Quintiles need each customer's position in a table-wide ordering; that
    ranking is range-partitioned (see :mod:`cartwheel.operators.ranking`)
    rather than a single-task window, so it scales with the customer count.
    """
    orders = _successful_orders(spark, root).where(F.col("created_at").isNotNull())
    per = orders.groupBy("customer_id").agg(F.max(F.to_date("created_at")).alias("_last"),
                                            F.count(F.lit(1)).alias("frequency"),
                                            F.sum("total_amount").alias("_monetary"))
    if as_of is None:
        # One scalar: the day after the latest order.
        latest = per.agg(F.max("_last")).first()[0]
        as_of = latest + __import__("datetime").timedelta(days=1) if latest is not None else None
    per = per.withColumn("_as_of", F.lit(str(as_of) if as_of is not None else None).cast("date"))
    per = per.select("customer_id", F.datediff("_as_of", "_last").cast("int").alias("recency_days"), "frequency",
                     money(F.coalesce(F.col("_monetary"), F.lit(0))).alias("monetary"))
    r = rank_within_groups(per, [], [F.desc("recency_days"), F.asc("customer_id")], "_r", "_n") \
        .withColumn("r_score", ntile_of("_r", "_n", 5)).drop("_r", "_n")
    f = rank_within_groups(r, [], [F.asc("frequency"), F.asc("customer_id")], "_r", "_n") \
        .withColumn("f_score", ntile_of("_r", "_n", 5)).drop("_r", "_n")
    m = rank_within_groups(f, [], [F.asc("monetary"), F.asc("customer_id")], "_r", "_n") \
        .withColumn("m_score", ntile_of("_r", "_n", 5)).drop("_r", "_n")
    return m.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def cohort_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first successful order and their later activity."""
    orders = _successful_orders(spark, root).where(F.col("created_at").isNotNull())
    months = orders.select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "customer_id")
    offset = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = active.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention")))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Customers placing their first successful order versus returning ones, per day."""
    orders = _successful_orders(spark, root).where(F.col("created_at").isNotNull()) \
        .withColumn("sales_date", F.to_date("created_at"))
    per_day = orders.groupBy("customer_id", "sales_date").agg(F.sum("total_amount").alias("_rev"))
    first = per_day.groupBy("customer_id").agg(F.min("sales_date").alias("_first"))
    tagged = per_day.join(first, "customer_id").withColumn("_new", F.col("sales_date") == F.col("_first"))
    agg = tagged.groupBy("sales_date").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        F.sum(F.when(F.col("_new"), F.col("_rev")).otherwise(0)).alias("_new_rev"),
        F.sum(F.when(~F.col("_new"), F.col("_rev")).otherwise(0)).alias("_ret_rev"))
    return agg.select("sales_date", "new_customers", "returning_customers",
                      money(F.coalesce(F.col("_new_rev"), F.lit(0))).alias("new_revenue"),
                      money(F.coalesce(F.col("_ret_rev"), F.lit(0))).alias("returning_revenue"))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between a customer's consecutive successful orders.

    Orders are numbered within each customer by a range-partitioned ranking,
    and each order is joined to the one before it, so even a customer with a
    large share of all orders is spread over many tasks.
    """
    orders = _successful_orders(spark, root).where(F.col("created_at").isNotNull()) \
        .select("customer_id", "created_at", "booking_id")
    ranked = rank_within_groups(orders, ["customer_id"], ["created_at", "booking_id"])
    prev = ranked.select("customer_id", (F.col("_rank") + 1).alias("_rank"), F.col("created_at").alias("_prev"))
    gaps = ranked.join(prev, ["customer_id", "_rank"], "inner").select(
        "customer_id", "_group_size",
        (F.expr("timestampdiff(MICROSECOND, _prev, created_at)").cast("double") / 86_400_000_000.0).alias("_days"))
    return gaps.groupBy("customer_id").agg(F.max("_group_size").alias("orders"),
                                          F.avg("_days").alias("mean_gap_days"),
                                          F.min("_days").alias("min_gap_days"),
                                          F.max("_days").alias("max_gap_days"))


def _age_band(age):
    return (F.when(age.isNull(), "unknown").when(age < 18, "under 18").when(age <= 24, "18-24")
            .when(age <= 34, "25-34").when(age <= 44, "35-44").when(age <= 54, "45-54").otherwise("55+"))


def age_band_spend(spark: SparkSession, root: str) -> DataFrame:
    """Successful spend and customers by age band at the time of the order."""
    births = unambiguous(inputs.customers(spark, root), "customer_id", ["birthdate"], compare=["birthdate"])
    births = births.withColumn("birthdate", F.when(F.col("birthdate") != F.lit("1900-01-01").cast("date"),
                                                   F.col("birthdate")))
    orders = inputs.bookings(spark, root).where(_success()).join(births, "customer_id", "left")
    d, b = F.to_date("created_at"), F.col("birthdate")
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    age = F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return (orders.groupBy(_age_band(age).alias("age_band"))
            .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
                 money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("total_spent")))


def revenue_by_home_location(spark: SparkSession, root: str) -> DataFrame:
    """Successful revenue, orders and customers per home province and month."""
    trimmed = {"home_location": F.trim(F.col("home_location"))}
    homes = unambiguous(inputs.customers(spark, root), "customer_id", ["home_location"],
                        compare=["home_location"], transform=trimmed)
    orders = _successful_orders(spark, root).join(homes, "customer_id", "left")
    return (orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"),
                           F.coalesce(F.col("home_location"), F.lit("Unknown")).alias("home_location"))
            .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
                 money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("revenue")))


def segment_value(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Customers and spend by gender and device type."""
    dim = customer_attributes(inputs.customers(spark, root), ["gender", "device_type"])
    orders = inputs.bookings(spark, root, first, last).where(F.col("customer_id").isNotNull()) \
        .join(dim, "customer_id", "left")
    agg = orders.groupBy("gender", "device_type").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(_success(), F.col("total_amount"))).alias("_spent"))
    spent = F.coalesce(F.col("_spent"), F.lit(0))
    return agg.select("gender", "device_type", "customers", "orders", money(spent).alias("total_spent"),
                      mean_half_up(spent, F.col("customers"), 2).alias("spent_per_customer"))


def signup_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    """Per sign-up month: sign-ups, first orders ever and within 30 days."""
    from cartwheel.operators.ranking import lower_median

    joins = unambiguous(inputs.customers(spark, root), "customer_id", ["first_join_date"],
                        compare=["first_join_date"]).where(F.col("first_join_date").isNotNull())
    first = _successful_orders(spark, root).where(F.col("created_at").isNotNull()) \
        .groupBy("customer_id").agg(F.min("created_at").alias("_first"))
    df = joins.join(first, "customer_id", "left").withColumn(
        "_days", F.datediff(F.to_date("_first"), F.col("first_join_date")))
    df = df.withColumn("signup_month", F.trunc("first_join_date", "month"))
    agg = df.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"), F.count("_first").alias("ordered_ever"),
        F.count_if(F.col("_days").between(0, 30)).alias("ordered_within_30d"))
    med = lower_median(df, ["signup_month"], "_days", ["customer_id"])
    return (agg.join(med, "signup_month", "left")
            .select("signup_month", "signups", "ordered_ever", "ordered_within_30d",
                    F.col("median").cast("int").alias("median_days_to_first_order")))


def shipment_distance_from_home(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance from the buyer's home to the delivery point."""
    from cartwheel.operators.ranking import lower_median

    cols = ["home_location_lat", "home_location_long", "home_location"]
    # Only the coordinates must agree over a customer's rows.
    homes = customer_attributes(inputs.customers(spark, root), cols, compare=cols[:2]) \
        .where(F.col("home_location_lat").isNotNull() & F.col("home_location_long").isNotNull())
    orders = inputs.bookings(spark, root).where(F.col("shipment_location_lat").isNotNull() &
                                               F.col("shipment_location_long").isNotNull())
    df = orders.join(homes, "customer_id", "inner")
    lat1, lon1 = F.radians(F.col("home_location_lat").cast("double")), F.radians(F.col("home_location_long").cast("double"))
    lat2, lon2 = F.radians(F.col("shipment_location_lat").cast("double")), F.radians(F.col("shipment_location_long").cast("double"))
    a = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    df = df.withColumn("_km", F.lit(2 * 6371.0) * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
    agg = df.groupBy("home_location").agg(F.count(F.lit(1)).alias("orders"), F.avg("_km").alias("mean_km"),
                                          (F.count_if(F.col("_km") > 50) / F.count(F.lit(1))).cast("double")
                                          .alias("share_over_50km"))
    med = lower_median(df, ["home_location"], "_km", ["booking_id"]).withColumnRenamed("home_location", "_hl")
    return (agg.join(med, agg["home_location"].eqNullSafe(med["_hl"]), "left")
            .select("home_location", "orders", F.col("median").alias("median_km"), "mean_km", "share_over_50km"))


def payment_recovery(orders: DataFrame, within_hours: int = 168) -> DataFrame:
    """What failed payments cost per method, and how much customers order again in time.

    A failed order is recovered when its customer has a successful one created
    later, at most ``within_hours`` after it; equal times don't count, and one
    success may recover several failed orders. Orders without a customer or a
    time are left out, missing amounts count 0.
    """
    orders = orders.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    # One row per customer and moment: what happens at the same time can't recover anything.
    moments = orders.groupBy("customer_id", "created_at").agg(
        F.max(F.when(_success(), F.col("created_at"))).alias("success"), F.count_if(_status("Failed")).alias("failures"))
    next_success = with_next(moments, ["customer_id"], ["created_at"], "success", "next_success").where("failures > 0")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    failed = (orders.where(_status("Failed")).select("customer_id", "created_at", "payment_method", "total_amount")
              .join(next_success.select("customer_id", "created_at", "next_success"), ["customer_id", "created_at"])
              .withColumn("hours", (micros("next_success") - micros("created_at")) / 3.6e9))
    recovered = F.coalesce(F.col("hours") <= within_hours, F.lit(False))
    lost = F.when(~recovered, F.col("total_amount"))
    return failed.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("failed_orders"), F.count_if(recovered).alias("recovered_orders"),
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("failed_amount"),
        money(F.coalesce(F.sum(lost), F.lit(0))).alias("lost_amount"),
        F.avg(F.when(recovered, F.col("hours"))).alias("mean_hours_to_recovery"))


def failed_payment_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Revenue lost to failed payments and won back within seven days, per payment method."""
    return payment_recovery(inputs.bookings(spark, root))


# -- revenue over time -----------------------------------------------------------------

def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of successful orders with its trailing seven-day sum and mean.

    One row per date from the first to the last such order; dates without one
    count 0. The window runs over daily sums, never over orders.
    """
    orders = inputs.bookings(spark, root).where("payment_status = 'Success' AND created_at IS NOT NULL")
    daily = (orders.groupBy(F.to_date("created_at").alias("sales_date"))
             .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue")))
    dates = (daily.agg(F.min("sales_date").alias("a"), F.max("sales_date").alias("b")).where("a IS NOT NULL")
             .select(F.explode(F.sequence("a", "b")).alias("sales_date")))
    week = Window.partitionBy().orderBy("sales_date").rowsBetween(-6, 0)
    filled = dates.join(daily, "sales_date", "left").fillna(0, ["orders", "revenue"])
    total = filled.withColumn("week", F.sum("revenue").over(week))
    return total.select("sales_date", "orders", money(F.col("revenue")).alias("revenue"), money(F.col("week")).alias("revenue_7d"),
                        mean_half_up(F.col("week"), F.lit(7), 2).alias("avg_7d"))


def sales_rollup_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Successful orders, their customers and revenue per day, ISO week, month and in all.

    Customers are counted once within each period, so counts of days don't add
    up to those of weeks or months.
    """
    orders = inputs.bookings(spark, root).where("payment_status = 'Success' AND created_at IS NOT NULL")
    per_buyer = (orders.groupBy(F.to_date("created_at").alias("day"), "customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    periods = F.array(*[F.struct(F.lit(level).alias("level"), start.cast("date").alias("period_start")) for level, start in (
        ("day", F.col("day")), ("week", F.date_trunc("week", "day")), ("month", F.date_trunc("month", "day")), ("all", F.lit(None)))])
    per_period = (per_buyer.select(F.explode(periods).alias("p"), "customer_id", "orders", "revenue")
                  .groupBy("p.level", "p.period_start", "customer_id")
                  .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    return (per_period.groupBy("level", "period_start")
            .agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("customers"),
                 money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")))
