"""Loading raw tables: keys, types, quarantine and the cleaned CSV exports."""

import datetime as dt
import logging

import pytest

from cartwheel.operators import cleaning

UUID = "00000000-0000-4000-8000-00000000000"


def quarantined(spark, warehouse, table, key):
    rows = spark.read.option("recursiveFileLookup", True).parquet(f"{warehouse}/quarantine/{table}/files").collect()
    return sorted((str(r[key]), r["reject_reason"]) for r in rows)


def shuffled_rows(df):
    """Whether the plan deals whole rows out by a hash."""
    return "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()


def test_rows_with_a_key_of_their_own_stay_where_they_are(spark):
    rows = [("a", 1), ("b", 1), ("b", 1), ("c", 1), ("c", 2), (None, 1), ("d", None)]
    single, repeated = cleaning.split_repeated(spark.createDataFrame(rows, "id string, x int"), "id")
    assert {tuple(r) for r in single.collect()} == {("a", 1), ("d", None)} and not shuffled_rows(single)
    assert sorted(map(tuple, repeated.collect())) == [("b", 1), ("b", 1), ("c", 1), ("c", 2)] and not shuffled_rows(repeated)
