"""Models trained and applied with Spark MLlib on features built by Spark.

Feature tables are DataFrame aggregations over the cleaned exports; training
and scoring are MLlib estimators, which are distributed, so nothing is
collected to the driver beyond model parameters.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.common import as_date
from cartwheel.plans import inputs
from cartwheel.plans.sessions import _session_events
from cartwheel.session import checkpoint_root

log = logging.getLogger(__name__)

SEED = 42
RETURN_DAYS = 28        # a customer returns with an order within so many days


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency, spend and basket breadth per buying customer."""
    orders = inputs.bookings_with_items(spark, root).where(
        (F.col("payment_status") == "Success") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    latest = orders.agg(F.max(F.to_date("created_at"))).first()[0]
    products = F.filter(F.transform(F.coalesce(F.col("items"), F.array()).cast(
        "array<struct<product_id:bigint,quantity:int,item_price:decimal(18,2)>>"), lambda x: x["product_id"]),
        lambda p: p.isNotNull())
    per = orders.select("customer_id", "created_at", "total_amount", F.explode_outer(products).alias("product_id"))
    agg = per.groupBy("customer_id").agg(
        F.datediff(F.lit(latest + dt.timedelta(days=1)), F.max(F.to_date("created_at"))).alias("recency_days"),
        F.count_distinct("created_at").alias("frequency"),
        F.count_distinct("product_id").alias("breadth"))
    spend = orders.groupBy("customer_id").agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spend"))
    return agg.join(spend, "customer_id")


def customer_kmeans_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """K-means segments on standardised recency, frequency, spend and breadth."""
    feats = customer_features(spark, root)
    cols = ["recency_days", "frequency", "spend", "breadth"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=SEED)])
    model = pipe.fit(feats)
    return model.transform(feats).select("customer_id", F.col("segment").cast("int"), *cols)


def payment_features(spark: SparkSession, root: str) -> DataFrame:
    orders = inputs.bookings_with_items(spark, root).where(F.col("created_at").isNotNull())
    device = inputs.customers(spark, root).groupBy("customer_id").agg(F.min("device_type").alias("device_type"))
    df = orders.join(device, "customer_id", "left")
    return df.select(
        "booking_id", "payment_status",
        F.coalesce(F.col("payment_method"), F.lit("none")).alias("method"),
        F.coalesce(F.col("device_type"), F.lit("none")).alias("device"),
        F.log1p(F.greatest(F.coalesce(F.col("total_amount"), F.lit(0)), F.lit(0)).cast("double")).alias("log_amount"),
        F.col("n_lines").cast("double").alias("lines"),
        F.col("promo_code").isNotNull().cast("double").alias("has_promo"),
        F.hour("created_at").cast("double").alias("hour"))


def payment_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each order's payment fails, from a logistic regression.

    Trained on orders whose status is 'Success' or 'Failed'; every order is
    scored. ``p_fail`` is the predicted probability of 'Failed'.
    """
    df = payment_features(spark, root)
    labelled = df.where(F.col("payment_status").isin("Success", "Failed")).withColumn(
        "label", (F.col("payment_status") == "Failed").cast("double"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["method", "device"], outputCols=["_m", "_d"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_m", "_d"], outputCols=["_mv", "_dv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_mv", "_dv", "log_amount", "lines", "has_promo", "hour"], outputCol="_x",
                        handleInvalid="keep"),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(labelled)
    scored = model.transform(df)
    return scored.select("booking_id", "payment_status",
                         vector_to_array("probability")[1].alias("p_fail"))


def product_recommendations(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top products per customer by implicit-feedback ALS on successful purchases."""
    lines = inputs.lines(spark, root).where((F.col("payment_status") == "Success") &
                                            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    ratings = lines.groupBy("customer_id", "product_id").agg(F.sum("quantity").cast("float").alias("strength"))
    ratings = ratings.where(F.col("customer_id").between(-(2 ** 31), 2 ** 31 - 1) &
                            F.col("product_id").between(-(2 ** 31), 2 ** 31 - 1))
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="strength", implicitPrefs=True,
              rank=16, maxIter=10, regParam=0.05, seed=SEED, coldStartStrategy="drop")
    model = als.fit(ratings.withColumn("customer_id", F.col("customer_id").cast("int"))
                    .withColumn("product_id", F.col("product_id").cast("int")))
    recs = model.recommendForAllUsers(top)
    return recs.select(F.col("customer_id").cast("bigint"), F.posexplode("recommendations").alias("pos", "r")) \
        .select("customer_id", (F.col("pos") + 1).alias("rank"), F.col("r.product_id").cast("bigint").alias("product_id"),
                F.col("r.rating").cast("double").alias("score"))


def daily_revenue_forecast(spark: SparkSession, root: str, horizon: int = 28) -> DataFrame:
    """Forecast daily successful revenue with a trend and weekday effects.

    A linear regression on days since the first sale plus weekday indicators,
    fitted to the daily history; the next ``horizon`` days are predicted.
    """
    orders = inputs.bookings(spark, root).where((F.col("payment_status") == "Success") &
                                               F.col("created_at").isNotNull())
    daily = orders.groupBy(F.to_date("created_at").alias("sales_date")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"))
    first, last = daily.agg(F.min("sales_date"), F.max("sales_date")).first()
    days = spark.range((last - first).days + 1 + horizon).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("sales_date"), F.col("id").cast("double").alias("t"))
    frame = days.join(daily, "sales_date", "left").withColumn(
        "revenue", F.when(F.col("sales_date") <= F.lit(last), F.coalesce(F.col("revenue"), F.lit(0.0))))
    frame = frame.withColumn("dow", F.dayofweek("sales_date").cast("double"))
    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["dow"], outputCols=["_dow"]),
        VectorAssembler(inputCols=["t", "_dow"], outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="revenue", regParam=0.1)])
    model = pipe.fit(frame.where(F.col("revenue").isNotNull()))
    future = frame.where(F.col("sales_date") > F.lit(last))
    return model.transform(future).select("sales_date", F.greatest(F.col("prediction"), F.lit(0.0))
                                          .alias("forecast_revenue"))


def session_booking_propensity(spark: SparkSession, root: str, first_events: int = 3) -> DataFrame:
    """Chance that a session ends in an order, from its first few events.

    Each session's first ``first_events`` events (by time, then id) are counted
    per event name and fed to a logistic regression whose label is whether the
    session has a booking event. Every session is scored. Tasks drop all but
    their first events of a session before these are shuffled, so a session of
    any length is a few rows per task. The features are stored, because
    training goes over them several times.
    """
    events = _session_events(spark, root).select("session_id", "event_time", "event_id", "event_name",
                                                 "traffic_source")
    in_order = Window.partitionBy("session_id").orderBy("event_time", "event_id")
    head = events.withColumn("_rank", F.row_number().over(in_order)).where(F.col("_rank") <= first_events)
    names = ["HOMEPAGE", "SEARCH", "ITEM_DETAIL", "SCROLL", "CLICK_PROMO", "ADD_TO_CART", "ADD_PROMO"]
    feats = head.groupBy("session_id").agg(
        *[F.count_if(F.col("event_name") == n).cast("double").alias(n.lower()) for n in names],
        F.max((F.col("traffic_source") == "WEB").cast("double")).alias("web"))
    label = events.groupBy("session_id").agg(F.max((F.col("event_name") == "BOOKING").cast("double")).alias("label"))
    checkpoint_root(spark)
    df = feats.join(label, "session_id").fillna(0.0).checkpoint(eager=True)
    cols = [n.lower() for n in names] + ["web"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="_x"),
                            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(df)
    return model.transform(df).select("session_id", F.col("label").cast("boolean").alias("booked"),
                                      vector_to_array("probability")[1].alias("p_booking"))


def buying_history(orders: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What each customer had bought before each date, and whether an order followed within ``RETURN_DAYS``.

    One aggregation for all dates; customers without an order before a date have no row for it.
    """
    rows = orders.select("customer_id", F.to_date("created_at").alias("day"), F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    rows = rows.withColumn("days", F.datediff("day", "as_of")).where(F.col("days") < RETURN_DAYS)
    past = F.when(F.col("days") < 0, -F.col("days"))
    return rows.groupBy("as_of", "customer_id").agg(
        F.count(past).alias("orders_before"), F.count_if(past <= 3 * RETURN_DAYS).alias("orders_lately"),
        F.min(past).alias("days_since_last"), F.max(past).alias("days_since_first"),
        F.bool_or(F.col("days") >= 0).alias("returned")).where("orders_before > 0")


def return_probabilities(orders: DataFrame, as_of: dt.date, earlier: int = 3) -> DataFrame:
    """Score the customers of ``orders`` (``customer_id``, ``created_at``) by their chance to order again.

    The model learns from ``earlier`` dates, ``RETURN_DAYS`` apart, whose
    outcomes were known at ``as_of``; later orders only fill ``returned``.
    Histories are counted in cells of a logarithmic scale, so the training
    table stays small at any number of customers and in one fixed order. One
    made-up customer of either outcome lets it learn from any table.
    """
    features = ["orders_before", "orders_lately", "days_since_last", "days_since_first"]
    cells = [F.floor(2 * F.log2(F.col(c) + 1)).cast("double").alias(f"_{c}") for c in features]
    names = [f"_{c}" for c in features]
    known = orders.where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
    past = buying_history(known, [as_of - dt.timedelta(days=RETURN_DAYS * (i + 1)) for i in range(earlier)])
    made_up = orders.sparkSession.createDataFrame([(0.0,) * len(names) + (label,) for label in (0.0, 1.0)],
                                                  ", ".join(f"{c} double" for c in [*names, "label"]))
    training = (past.select(*cells, F.col("returned").cast("double").alias("label")).union(made_up)
                .groupBy(*names, "label").agg(F.count(F.lit(1)).cast("double").alias("customers"))
                .repartition(1).sortWithinPartitions(*names, "label"))
    model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="_x"),
                             LogisticRegression(featuresCol="_x", weightCol="customers", maxIter=100, regParam=0.001)]).fit(training)
    scored = model.transform(buying_history(orders, [as_of]).select("customer_id", "orders_before", "returned", *cells))
    return scored.select("customer_id", "orders_before", "returned", vector_to_array("probability")[1].alias("return_probability"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Chance that a customer who returned scores above one who didn't; none without customers of both kinds."""
    if scored.select("returned").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="return_probability", numBins=0).evaluate(
        scored.withColumn("label", F.col("returned").cast("double")))


def customer_return_prediction(spark: SparkSession, root: str, as_of="2022-12-04") -> DataFrame:
    """Each customer's chance to order again within four weeks of ``as_of``; logs how well it ranks them."""
    orders = inputs.bookings(spark, root).where((F.col("payment_status") == "Success") & F.col("customer_id").isNotNull()
                                                & F.col("created_at").isNotNull())
    scored = return_probabilities(orders, as_date(as_of))
    log.info("area under the ROC curve: %s", area_under_roc(scored))
    return scored
