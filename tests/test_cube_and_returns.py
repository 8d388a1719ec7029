"""The sales cube, the return forecast and the erasure of customers, against plain loops."""

import datetime as dt
import random
from itertools import combinations

from cartwheel.plans import erasure, inputs, models
from tests.conftest import write_exports


def test_return_scores_use_no_later_orders(spark):
    rng, start, rows = random.Random(4), dt.datetime(2022, 6, 1), []
    for customer in range(300):       # made up: every customer orders at a steady pace of their own
        gap, day = rng.choice([9, 20, 90, 200]), rng.random() * 60
        while day < 220:
            rows.append((customer, start + dt.timedelta(days=day)))
            day += gap * (0.5 + rng.random())
    as_of = dt.date(2022, 12, 4)
    orders = spark.createDataFrame(rows, "customer_id bigint, created_at timestamp_ntz")
    scored = models.return_probabilities(orders, as_of)
    got = {r["customer_id"]: r for r in scored.collect()}
    midnight = dt.datetime(2022, 12, 4)
    for customer, r in got.items():
        times = [t for c, t in rows if c == customer]
        assert r["orders_before"] == sum(t < midnight for t in times) > 0
        assert r["returned"] == any(midnight <= t < midnight + dt.timedelta(days=28) for t in times)
    assert models.area_under_roc(scored) > 0.7
    known = models.return_probabilities(orders.where("created_at < timestamp_ntz'2022-12-04'"), as_of)
    assert {r["customer_id"]: r["return_probability"] for r in known.collect()} == {c: r["return_probability"] for c, r in got.items()}
    assert models.return_probabilities(orders.limit(0), as_of).count() == 0


def test_propensity_learns_from_first_events_read_once(spark, scratch):
    at = lambda s: dt.datetime(2022, 6, 1, 12, 0, s)
    clicks = [dict(event_id=f"{session}-{i}", session_id=f"s{session}", event_time=at(i), event_name=name, traffic_source="WEB")
              for session in range(20) for i, name in enumerate(
                  ["HOMEPAGE", "ADD_TO_CART" if session % 2 else "SEARCH", "SCROLL", "SEARCH", "BOOKING" if session % 2 else "SCROLL"])]
    scored = models.session_booking_propensity(spark, write_exports(spark, scratch, clicks=clicks))
    rows = {r["session_id"]: r for r in scored.collect()}
    assert len(rows) == 20 and all(r["booked"] == (r["p_booking"] > 0.5) == bool(int(k[1:]) % 2) for k, r in rows.items())
    assert scored.inputFiles() == []       # scores come from stored features, not from cleaning the clicks again
