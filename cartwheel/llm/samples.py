"""Bounded samples of rows that may be collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, wanted: int, *key: str | Column) -> DataFrame:
    """About ``wanted`` rows, chosen by a hash of ``key`` so that reruns agree; all rows if there are fewer.

    The share to keep follows from the number of rows, so each task passes on
    only its part of the sample however many tasks there are.
    """
    total = rows.count()
    if total <= wanted:
        return rows
    return rows.where(F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(wanted / total * (1 << 30)) + 1)
