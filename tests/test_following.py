"""Looking along an order, and the jobs built on it, against plain loops."""

import datetime as dt
from decimal import Decimal

import numpy as np

from cartwheel.operators.following import with_next, with_running_max
from cartwheel.plans import inputs, orders, quality
from pyspark.sql import functions as F


def at(hour, day=1, micro=0):
    return dt.datetime(2022, 6, day, hour, 0, 0, micro)


def test_next_value_of_a_group_spread_over_tasks(spark):
    rng = np.random.default_rng(1)
    rows = [(int(g), i, int(v) if v % 4 == 0 else None) for i, (g, v) in enumerate(zip(rng.integers(0, 3, 900) // 2, rng.integers(0, 99, 900)))]
    df = spark.createDataFrame(rows, "g int, i int, v int").repartition(5)
    for backwards in (False, True):
        want = {}
        for g, i, _ in rows:
            later = [(j, v) for h, j, v in rows if h == g and v is not None and (j < i if backwards else j > i)]
            want[i] = (max if backwards else min)(later, default=(0, None))[1]
        got = with_next(df, ["g"], ["i"], "v", "next", backwards).collect()
        assert {r["i"]: r["next"] for r in got} == want and len(got) == len(rows)
    top = {r["i"]: r["top"] for r in with_running_max(df, "i", F.col("v"), "top").collect()}
    seen = None
    for _, i, v in rows:
        seen = v if seen is None or (v is not None and v > seen) else seen
        assert top[i] == seen


def test_failed_payments_won_back(spark):
    rows = [  # customer, time, status, method, amount
        (1, at(1), "Failed", "Card", 100), (1, at(1), "Success", "Card", 7),        # the same time doesn't count
        (1, at(4), "Failed", "Card", None), (1, at(6), "Success", "Cash", 5),       # wins both back
        (2, at(0, 1), "Failed", "Card", 50), (2, at(0, 8), "Success", "Card", 50),  # after exactly 168 hours
        (3, at(0, 1), "Failed", "Cash", 20), (3, at(0, 8, 1), "Success", "Cash", 20),
        (4, at(1), "Failed", None, 9), (None, at(1), "Failed", "Card", 1), (5, None, "Failed", "Card", 1), (4, at(2), "success", "Card", 1)]
    df = spark.createDataFrame(rows, "customer_id bigint, created_at timestamp_ntz, payment_status string, payment_method string, total_amount bigint")
    got = {r["payment_method"]: tuple(r)[1:] for r in orders.payment_recovery(df).collect()}
    assert got == {"Card": (3, 3, Decimal(150), Decimal(0), (5 + 2 + 168) / 3), "Cash": (1, 0, Decimal(20), Decimal(20), None),
                   None: (1, 0, Decimal(9), Decimal(9), None)}


def test_volume_anomalies(spark):
    start = dt.date(2022, 6, 1)
    values = [10, 0, 7] + [5] * 4 + [20, 0, 7] + [5] * 4 + [30, 8, 7] + [5] * 4 + [40, 4, 7] + [5] * 4 + [12, 9, None, 11]
    rows = [(start + dt.timedelta(days=i), "orders", v) for i, v in enumerate(values)]
    got = {r["data_date"]: tuple(r)[2:] for r in quality.volume_anomalies(spark.createDataFrame(rows, "data_date date, measure string, value bigint")).collect()}
    assert len(got) == 32 and {got[start + dt.timedelta(days=i)][1:] for i in range(28)} == {(None, "no baseline")}
    assert [got[start + dt.timedelta(days=i)] for i in range(28, 32)] == [
        (12, 25, "low"), (9, 2, "high"), (0, 7, "low"), (11, 5, "high")]
