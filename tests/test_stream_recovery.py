"""Streams that stop between two of their writes and are started again."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cartwheel.streaming import marts
from tests.conftest import BOOKINGS_DDL, write_exports

IDS = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(5)]


def day(d):
    return dt.datetime(2022, 6, d, 12)


def booking(i, at, status="Success", amount=10):
    return {"booking_id": IDS[i], "created_at": at, "payment_status": status, "total_amount": amount,
            "product_metadata": "[]"}


def add_bookings(spark, root, *rows):
    cols = [c.strip().split(" ")[0] for c in BOOKINGS_DDL.split(", ")]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    spark.createDataFrame(data, BOOKINGS_DDL).coalesce(1).write.mode("append").parquet(f"{root}/bookings.parquet")


def stop_before_write(monkeypatch, job, ending, *args):
    """Run ``job`` but fail where it would write to a path with this ending."""
    write = DataFrameWriter.parquet

    def fail(self, path, *rest, **options):
        if path.endswith(ending):
            raise RuntimeError("stopped by the test")
        return write(self, path, *rest, **options)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(StreamingQueryException):
            job(*args)


def test_traffic_mart_after_a_stop_before_the_mart(spark, scratch, monkeypatch):
    click = lambda i, source: {"event_id": IDS[i], "session_id": IDS[0], "event_name": "SEARCH", "event_time": day(1),
                               "traffic_source": source}
    root = write_exports(spark, f"{scratch}/in", clicks=[click(1, "WEB"), click(2, "WEB"), click(2, "WEB"), click(3, None)])
    args = (spark, root, f"{scratch}/warehouse")
    stop_before_write(monkeypatch, marts.stream_traffic_source_mart, "/mart", *args)
    for _ in range(2):      # the second run finds nothing new
        rows = {tuple(r) for r in marts.stream_traffic_source_mart(*args).collect()}
        assert rows == {(day(1).date(), "WEB", 1, 2, 1), (day(1).date(), "Unknown", 1, 1, 1)}
