"""Profiling and data-quality checks on the raw exports.

Every check returns a report DataFrame (one row per finding), so it can be
inspected, stored or compared; :func:`require_empty` turns a report into a
failure for pipelines that must stop on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.common import PERIOD_END, PERIOD_START, as_date, in_period, is_uuid, on_dates
from cartwheel.functions.literals import canonical_json, json_kind, normalize_list_text, normalize_object_text
from cartwheel.operators.baskets import basket_elements, element_typed
from cartwheel.plans import inputs
from cartwheel.sources.exports import BOOKINGS, CLICKS, CUSTOMERS, EXPORTS, PRODUCTS, export_path, read_export


class CheckFailed(RuntimeError):
    """A data-quality check found rows it does not allow."""


def require_empty(report: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` listing every finding of ``report`` (a short summary)."""
    found = report.collect()
    if found:
        detail = "; ".join(", ".join(f"{k}={v}" for k, v in r.asDict().items()) for r in found)
        raise CheckFailed(f"{what}: {detail}")


# -- profiles -------------------------------------------------------------------

def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, one row per column in table order.

    One aggregation pass computes all counts; the single result row is then
    turned into rows.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
        for i, c in enumerate(df.columns)])).alias("r"))
    return stacked.select("r.column_name", "r.null_count")


def null_profile_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the transactions export, June-December 2022."""
    return null_profile(read_export(spark, root, BOOKINGS).where(in_period(F.col("created_at"))))


def null_profile_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the click export, June-December 2022."""
    return null_profile(read_export(spark, root, CLICKS).where(in_period(F.col("event_time"))))


def value_counts(df: DataFrame, col: str, name: str = "row_count") -> DataFrame:
    """Frequency of each non-null value, largest first."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(col)))


def event_metadata_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each normalised click payload in the main period."""
    df = read_export(spark, root, CLICKS).where(in_period(F.col("event_time")))
    return value_counts(df.select(normalize_object_text(F.col("event_metadata")).alias("event_metadata")),
                        "event_metadata")


def normalize_basket_json(spark: SparkSession, root: str) -> DataFrame:
    """Every booking row with its basket rewritten as canonical JSON ('[]' fallback)."""
    df = read_export(spark, root, BOOKINGS)
    return df.select("booking_id", normalize_list_text(F.col("product_metadata")).alias("product_metadata"))


def product_metadata_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each normalised basket text in the main period."""
    df = read_export(spark, root, BOOKINGS).where(in_period(F.col("created_at")))
    return value_counts(df.select(normalize_list_text(F.col("product_metadata")).alias("product_metadata")),
                        "product_metadata")


# -- keys ---------------------------------------------------------------------------

# Export, key column, whether the key is a UUID (compared lower-cased).
PRIMARY_KEYS = [(PRODUCTS, "id", False), (CUSTOMERS, "customer_id", False),
                (BOOKINGS, "booking_id", True), (CLICKS, "event_id", True)]


def key_violations(df: DataFrame, table: str, key: str, is_uuid_key: bool) -> DataFrame:
    """Null keys and keys on more than one row, with how many rows differ.

    Rows are first counted per distinct (key, row) and then per key, both as
    map-side-combining aggregations.
    """
    k = F.lower(F.col(key)) if is_uuid_key else F.col(key)
    rest = [c for c in df.columns if c != key]
    distinct_rows = df.groupBy(k.alias("_key"), *rest).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy("_key").agg(F.sum("_n").alias("row_count"),
                                                F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.where(F.col("_key").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"), F.col("_key").cast("string").alias("key_value"),
                    F.col("row_count").cast("bigint"), "distinct_rows"))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated primary keys in the four raw exports."""
    reports = [key_violations(read_export(spark, root, t), t, k, u) for t, k, u in PRIMARY_KEYS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def uuid_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers written in more than one letter case."""
    checked = {BOOKINGS: ["booking_id", "session_id"], CLICKS: ["event_id", "session_id"],
               CUSTOMERS: ["username", "device_id"]}
    parts = []
    for table, cols in checked.items():
        df = read_export(spark, root, table)
        # One scan per export: its id columns become (column, spelling) rows.
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols])).alias("p")) \
            .select("p.*").where(F.col("spelling").isNotNull())
        spellings = pairs.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("_n"))
        agg = spellings.groupBy("column_name", F.lower("spelling").alias("value")).agg(
            F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
        parts.append(agg.where(F.col("spellings") >= 2).select(
            F.lit(table).alias("table_name"), "column_name", "value", "spellings", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- types --------------------------------------------------------------------------

def _violations(df: DataFrame, id_col: str, rules: list) -> DataFrame:
    """One row per (row, failed rule) from ``(condition, column, rule)`` triples."""
    found = F.filter(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
        for cond, col, rule in rules]), lambda x: x.isNotNull())
    return (df.select(F.col(id_col), F.explode(found).alias("v"))
            .select(id_col, "v.column_name", "v.rule"))


def type_violations_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Values of the transactions export the typed tables would reject."""
    df = read_export(spark, root, BOOKINGS)
    df = df.withColumn("_canon", canonical_json(F.col("product_metadata")))
    kind = json_kind(F.col("_canon"))
    elems = basket_elements(F.col("_canon"))
    text = F.col("product_metadata")
    rules = [
        (~is_uuid(F.col("booking_id")), "booking_id", "uuid"),
        (F.col("session_id").isNotNull() & ~is_uuid(F.col("session_id")), "session_id", "uuid"),
        (text.isNotNull() & F.col("_canon").isNull(), "product_metadata", "json"),
        (text.isNotNull() & kind.isNotNull() & (kind != "list"), "product_metadata", "array"),
        ((kind == "list") & (elems.isNull() | ~F.forall(elems, element_typed)), "product_metadata", "element"),
    ]
    return _violations(df, "booking_id", rules)


def type_violations_click_events(spark: SparkSession, root: str) -> DataFrame:
    """Values of the click export the typed clicks table would reject or alter."""
    df = read_export(spark, root, CLICKS).withColumn("_canon", canonical_json(F.col("event_metadata")))
    kind = json_kind(F.col("_canon"))
    text = F.col("event_metadata")
    rules = [
        (~is_uuid(F.col("event_id")), "event_id", "uuid"),
        (F.col("session_id").isNotNull() & ~is_uuid(F.col("session_id")), "session_id", "uuid"),
        (text.isNotNull() & F.col("_canon").isNull(), "event_metadata", "json"),
        (text.isNotNull() & kind.isNotNull() & (kind != "object"), "event_metadata", "object"),
    ]
    return _violations(df, "event_id", rules)


EMAIL_PATTERN = r"^[^@]+@[^@]+\z"


def type_violations_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer values the typed table would reject, implausible dates, bad emails."""
    df = read_export(spark, root, CUSTOMERS)
    email = F.col("email")
    rules = [
        (F.col("username").isNotNull() & ~is_uuid(F.col("username")), "username", "uuid"),
        (F.col("device_id").isNotNull() & ~is_uuid(F.col("device_id")), "device_id", "uuid"),
        (F.col("birthdate").isNotNull() & ((F.col("birthdate") < F.lit("1900-01-02").cast("date")) |
                                           (F.col("birthdate") > F.col("first_join_date"))),
         "birthdate", "birthdate"),
        (email.isNotNull() & (~email.rlike(EMAIL_PATTERN) | email.rlike(r"\s")), "email", "email"),
        (F.col("customer_id").isNotNull() & ~F.col("customer_id").between(-(2 ** 31), 2 ** 31 - 1),
         "customer_id", "int"),
    ]
    return _violations(df, "customer_id", rules)


# -- completeness -------------------------------------------------------------------

FACT_DATES = {"transactions": (BOOKINGS, "created_at"), "clicks": (CLICKS, "event_time")}


def _span(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    spans = []
    for table, col in FACT_DATES.values():
        r = read_export(spark, root, table).agg(F.min(F.to_date(col)), F.max(F.to_date(col))).first()
        spans.append(r)
    firsts = [r[0] for r in spans if r[0] is not None]
    lasts = [r[1] for r in spans if r[1] is not None]
    return min(firsts), max(lasts)


def date_spine(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar date in ``[first, last]``."""
    days = (last - first).days + 1
    return spark.range(max(days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("data_date"))


def check_date_coverage(spark: SparkSession, root: str, first=None, last=None, strict: bool = False) -> DataFrame:
    """Rows per fact table and date over a range; zero-row dates are missing.

    With ``strict`` a missing date raises :class:`CheckFailed` naming the table
    and date, which is how the daily run stops before touching any mart.
    """
    first, last = as_date(first), as_date(last)
    if first is None or last is None:
        lo, hi = _span(spark, root)
        first, last = first or lo, last or hi
    spine = date_spine(spark, first, last)
    parts = []
    for name, (table, col) in FACT_DATES.items():
        counts = (read_export(spark, root, table).where(on_dates(F.col(col), first, last))
                  .groupBy(F.to_date(col).alias("data_date")).agg(F.count(F.lit(1)).alias("row_count")))
        parts.append(spine.join(counts, "data_date", "left").select(
            F.lit(name).alias("table_name"), "data_date",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")))
    report = parts[0].unionByName(parts[1]).withColumn("is_missing", F.col("row_count") == 0)
    if strict:
        require_empty(report.where(F.col("is_missing")).select("table_name", "data_date"), "no data")
    return report


def dates_with_bookings(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Dates of the range on which at least one booking row was created."""
    df = read_export(spark, root, BOOKINGS).where(on_dates(F.col("created_at"), first, last))
    return df.select(F.to_date("created_at").alias("sales_date")).distinct()


def _readable(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def check_source_files(spark: SparkSession, root: str, names=EXPORTS) -> DataFrame:
    """Required exports that are absent (or unreadable) under ``root``."""
    missing = [n for n in names if not _readable(spark, export_path(root, n))]
    return spark.createDataFrame([(n,) for n in missing], "file_name string")


def check_tables_exist(spark: SparkSession, warehouse: str, names) -> DataFrame:
    """Required warehouse tables (``layer/name``) that do not exist yet."""
    from cartwheel.sources.warehouse import table_exists

    missing = [n for n in names if not table_exists(spark, warehouse, n)]
    return spark.createDataFrame([(n,) for n in missing], "table_name string")


def volume_anomalies(measures: DataFrame) -> DataFrame:
    """Compare each date's value with the same weekday of the four weeks before.

    ``measures`` has ``data_date``, ``measure`` and ``value``, one row for
    every date of a period; a null value counts 0. ``expected`` is the median of the four
    earlier values (mean of the middle two), unknown for the first four weeks.
    A value under half of it is ``low``, one over twice of it ``high``.
    """
    filled = measures.withColumn("value", F.coalesce("value", F.lit(0)).cast("decimal(38,2)"))
    by_date = Window.partitionBy("measure").orderBy("data_date")
    earlier = F.array_sort(F.array(*[F.lag("value", 7 * week).over(by_date) for week in (1, 2, 3, 4)]))
    known = filled.withColumn("_earlier", earlier)
    # Nulls sort last, so the fourth value is missing whenever any is.
    expected = F.when(F.col("_earlier")[3].isNotNull(), (F.col("_earlier")[1] + F.col("_earlier")[2]) / 2).cast("decimal(38,2)")
    known = known.withColumn("expected", expected)
    status = (F.when(F.col("expected").isNull(), "no baseline").when(2 * F.col("value") < F.col("expected"), "low")
              .when(F.col("value") > 2 * F.col("expected"), "high").otherwise("normal"))
    return known.select("data_date", "measure", "value", "expected", status.alias("status"))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Dates of the main period on which orders, revenue or clicks are far from usual."""
    first, last = PERIOD_START.date(), PERIOD_END.date() - dt.timedelta(days=1)
    orders = inputs.bookings(spark, root, first, last).groupBy(F.to_date("created_at").alias("data_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.when(F.col("payment_status") == "Success", F.col("total_amount"))).alias("revenue"))
    clicks = inputs.clicks(spark, root, first, last).groupBy(F.to_date("event_time").alias("data_date")).agg(
        F.count(F.lit(1)).alias("clicks"))
    by_day = (date_spine(spark, first, last).join(orders, "data_date", "left").join(clicks, "data_date", "left")
              .unpivot("data_date", ["orders", "revenue", "clicks"], "measure", "value"))
    return volume_anomalies(by_day)
