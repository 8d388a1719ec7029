"""Inputs that are large, odd or spread over many partitions."""

import datetime as dt
from decimal import Decimal
from pyspark.sql import functions as F

from cartwheel.functions.literals import canonical_json
from cartwheel.plans import orders
from cartwheel.sources.exports import read_csv, write_csv
from tests.conftest import write_exports


def test_long_and_odd_baskets(spark, scratch):
    item = "{'product_id': 1, 'quantity': 2, 'item_price': 3}"
    # Made-up baskets: a very long one, half a surrogate pair, and a list with an empty element.
    texts = ["[" + ", ".join([item] * 50_000) + "]", '{"a":"\\ud800"}', f"[{item}, None]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    read = [r[0] for r in df.select(canonical_json(F.col("t"))).collect()]
    assert read[0].count("product_id") == 50_000 and read[1] is None and read[2].endswith("null]")
    root = write_exports(spark, scratch, bookings=[
        {"booking_id": str(i), "product_metadata": t} for i, t in enumerate(texts)])
    assert {r["booking_id"] for r in orders.booking_line_items(spark, root).select("booking_id").distinct().collect()} == {"0"}


def test_csv_returns_every_cell_unchanged(spark, scratch):
    rows = [(" both ends ", 1), ("", 2), (None, 3), ('a "quoted", cell', 4), ("two\nlines", 5), ("plain", None)]
    df = spark.createDataFrame(rows, "t string, n int")
    back = read_csv(spark, write_csv(df, f"{scratch}/csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_revenue_over_time(spark, scratch):
    day = lambda d, h=1: dt.datetime(2022, 6, d, h)
    row = lambda i, at, who, amount, status="Success": {
        "booking_id": i, "created_at": at, "customer_id": who, "total_amount": amount, "payment_status": status}
    root = write_exports(spark, scratch, bookings=[
        row("a", day(1), 1, 70), row("b", day(1, 5), 1, 30), row("c", day(9), 2, 10), row("c", day(9), 2, 10),
        row("d", day(8), 3, 1), row("e", day(8), None, 5), row("f", day(12), 3, 99, "Failed"), row("g", None, 3, 99)])
    rolling = {r["sales_date"].day: tuple(r)[1:] for r in orders.rolling_7day_revenue(spark, root).collect()}
    assert len(rolling) == 9 and rolling[4] == (0, Decimal(0), Decimal(100), Decimal("14.29"))
    assert rolling[9] == (1, Decimal(10), Decimal(16), Decimal("2.29"))
    found = {(r["level"], r["period_start"]): tuple(r)[2:] for r in orders.sales_rollup_calendar(spark, root).collect()}
    assert found[("all", None)] == found[("month", dt.date(2022, 6, 1))] == (5, 3, Decimal(116))
    assert found[("week", dt.date(2022, 6, 6))] == (3, 2, Decimal(16)) and len(found) == 7
