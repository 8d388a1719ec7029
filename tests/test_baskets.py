import datetime as dt
import itertools

from pyspark.sql import functions as F
from cartwheel.operators.baskets import line_items, with_basket
from cartwheel.plans import baskets, quality
from tests.conftest import write_exports


def _booking(bid, text, status="Success"):
    return dict(booking_id=bid, customer_id=1, created_at=dt.datetime(2022, 6, 1), payment_status=status,
                total_amount=10, product_metadata=text)


def test_line_items_rules(spark):
    rows = [("a", "[{'product_id': '7', 'quantity': 2, 'item_price': 5, 'size': 'M'}]"),
            ("b", "[{'product_id': 7, 'quantity': 1.5, 'item_price': 5}]"),
            ("c", "{}"), ("d", None), ("e", "[]"), ("f", "[{'quantity': 1}]"),
            ("g", "[{'product_id': 1, 'quantity': 1, 'item_price': 2}, {'product_id': 1, 'quantity': 1}]"),
            ("h", "[1, 2]"), ("i", "[{'product_id': True, 'quantity': 1}]")]
    df = spark.createDataFrame(rows, "booking_id string, product_metadata string")
    for c in ("session_id", "payment_method", "payment_status", "promo_code"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("customer_id", "promo_amount", "shipment_fee", "total_amount"):
        df = df.withColumn(c, F.lit(None).cast("bigint"))
    for c in ("created_at", "shipment_date_limit"):
        df = df.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    got = sorted(((r["booking_id"], r["product_id"], r["quantity"], r["item_price"])
                  for r in line_items(with_basket(df), "basket").collect()), key=repr)
    assert [g[:3] for g in got] == [("a", 7, 2), ("f", None, 1), ("g", 1, 1), ("g", 1, 1)]


def test_pair_counts_match_brute_force(spark, scratch):
    # Made-up baskets for the test.
    sets = [[1, 2, 3], [1, 2], [2, 3], [1, 2, 3, 4], [4], [1, 2]]
    text = lambda items: "[" + ", ".join(f"{{'product_id': {p}, 'quantity': 1, 'item_price': 1}}" for p in items) + "]"
    root = write_exports(spark, scratch, [_booking(f"b{i}", text(s)) for i, s in enumerate(sets)] +
                         [_booking("bx", text([1, 2]), "Failed")])
    got = {(r["product_a"], r["product_b"]): r["orders_together"]
           for r in baskets.basket_pair_counts(spark, root, min_orders=2).collect()}
    expect = {}
    for s in sets:
        for a, b in itertools.combinations(sorted(set(s)), 2):
            expect[(a, b)] = expect.get((a, b), 0) + 1
    assert got == {k: v for k, v in expect.items() if v >= 2}
    items = {tuple(r["items"]): r["frequency"] for r in baskets.frequent_itemsets(spark, root, 0.5).collect()}
    assert items == {(1,): 4, (2,): 5, (3,): 3, (1, 2): 4, (2, 3): 3}


def test_type_violation_rules(spark, scratch):
    # Made-up malformed rows for the test.
    rows = [_booking("not-a-uuid", "junk"), _booking("0b1f0a3e-1111-2222-3333-444455556666", "{'a': 1}"),
            _booking("0b1f0a3e-1111-2222-3333-444455556667", "[{'product_id': 1.5, 'quantity': 1}]")]
    root = write_exports(spark, scratch, rows)
    got = sorted((r["column_name"], r["rule"]) for r in quality.type_violations_bookings(spark, root).collect())
    assert got == [("booking_id", "uuid"), ("product_metadata", "array"), ("product_metadata", "element"),
                   ("product_metadata", "json")]
