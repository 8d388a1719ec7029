"""Dimension lookups that stay correct when the dimension's keys repeat.

The catalog and customer exports repeat ids, sometimes with different
values. An attribute is only trusted when every row of the id agrees; an
ambiguous id gets nulls rather than an arbitrary pick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unambiguous(df: DataFrame, key: str, cols: list[str], compare: list[str] | None = None,
                transform: dict | None = None) -> DataFrame:
    """One row per non-null ``key`` with ``cols`` kept only where rows agree.

    ``compare`` names the columns whose values must agree (default: the
    whole row). ``transform`` maps a column name to an expression applied
    before comparing (for example trimming text).
    """
    transform = transform or {}
    compare = compare or [c for c in df.columns if c != key]
    needed = list(dict.fromkeys(compare + cols))
    base = df.where(F.col(key).isNotNull()).select(
        key, *[transform.get(c, F.col(c)).alias(c) for c in needed])
    cmp_row = F.struct(*compare)
    agg = base.groupBy(key).agg(F.min(cmp_row).alias("_lo"), F.max(cmp_row).alias("_hi"),
                                *[F.min(c).alias(f"_v_{c}") for c in cols if c not in compare])
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    out = [F.col(key)]
    for c in cols:
        src = F.col(f"_lo.{c}") if c in compare else F.col(f"_v_{c}")
        out.append(F.when(agree, src).alias(c))
    return agg.select(*out)


def product_attributes(catalog: DataFrame) -> DataFrame:
    """Catalog attributes per product id; null when the id's rows disagree."""
    cols = ["productDisplayName", "masterCategory", "subCategory", "articleType"]
    return unambiguous(catalog, "id", cols)


def customer_attributes(customers: DataFrame, cols: list[str], compare: list[str] | None = None,
                        transform: dict | None = None) -> DataFrame:
    """Customer attributes per customer id; null when the id's rows disagree.

    The customer export grows with the business, so it is not broadcast by
    hand: the planner and AQE pick the join from its measured size.
    """
    return unambiguous(customers, "customer_id", cols, compare, transform)
