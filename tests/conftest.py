import os
import tempfile

import pytest

from cartwheel.session import build_session

BOOKINGS_DDL = ("created_at timestamp_ntz, customer_id bigint, booking_id string, session_id string, "
                "product_metadata string, payment_method string, payment_status string, promo_amount bigint, "
                "promo_code string, shipment_fee bigint, shipment_date_limit timestamp_ntz, "
                "shipment_location_lat decimal(18,15), shipment_location_long decimal(18,15), total_amount bigint")
CLICKS_DDL = ("session_id string, event_name string, event_time timestamp_ntz, event_id string, "
              "traffic_source string, event_metadata string")
PRODUCTS_DDL = ("id bigint, gender string, masterCategory string, subCategory string, articleType string, "
                "baseColour string, season string, year int, usage string, productDisplayName string")
CUSTOMERS_DDL = ("customer_id bigint, first_name string, last_name string, username string, email string, "
                 "gender string, birthdate date, device_type string, device_id string, device_version string, "
                 "home_location_lat decimal(18,15), home_location_long decimal(18,15), home_location string, "
                 "home_country string, first_join_date date")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "cartwheel-tests", 4, {
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
        "spark.cartwheel.warehouse.dir": f"{scratch}/warehouse",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_exports(spark, root, bookings=(), clicks=(), products=(), customers=()):
    """Write small export tables (rows as dicts; missing columns are null)."""
    for name, ddl, rows in (("bookings", BOOKINGS_DDL, bookings), ("click_stream", CLICKS_DDL, clicks),
                            ("product_catalog", PRODUCTS_DDL, products),
                            ("shop_customers", CUSTOMERS_DDL, customers)):
        cols = [c.strip().split(" ")[0] for c in _split(ddl)]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, ddl).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def _split(ddl):
    import re
    return re.split(r",(?![^()]*\))", ddl)
