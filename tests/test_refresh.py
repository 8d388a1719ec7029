"""Publishing marts: idempotent, date-scoped, safe on failure."""

import datetime as dt

import pytest

from cartwheel.plans import inputs
from cartwheel.session import checkpoint_root


def _dates(rows, col):
    return sorted({r[col] for r in rows})


def booking(i, at, status="Success", **other):
    return {"booking_id": f"00000000-0000-4000-8000-00000000000{i}", "created_at": at, "payment_status": status, "customer_id": 1,
            "total_amount": 10, "product_metadata": "[{'product_id': 1, 'quantity': 1, 'item_price': 10}]", **other}


def test_many_checkpoints_in_one_session(spark):
    folders = {checkpoint_root(spark) for _ in range(200)}
    assert len(folders) == 1
    assert spark.range(3).checkpoint().count() == 3
