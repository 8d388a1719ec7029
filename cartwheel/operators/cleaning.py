"""Cleaning the raw exports: id case, repeated rows, the export period.

Rows of the exports repeat: mostly exact copies, sometimes a copy with a
changed value. The rule used throughout is "exact copies once, ids with
differing copies left out": an id whose copies all agree keeps one row, an id
whose copies disagree is dropped, since neither copy can be trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root

KEYS_IN_EVERY_TASK = 3_000_000      # longer lists are shuffled


def lower_ids(df: DataFrame, *cols: str) -> DataFrame:
    """Lower-case identifier columns in place (UUIDs compare case-blind)."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def dedupe_exact(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose rows are all identical; other keys dropped.

    A single aggregation keyed by ``key`` keeps the smallest and largest row
    of each key; they are equal exactly when every copy is the same. The
    aggregation combines map-side, so a key repeated across many rows - even
    one holding a large share of the table - shrinks before the shuffle.
    """
    rest = [c for c in df.columns if c != key]
    row = F.struct(*rest)
    grouped = (df.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return (grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(*[F.col(key) if c == key else F.col(f"_lo.{c}").alias(c) for c in df.columns]))


def key_list(keys: DataFrame) -> DataFrame:
    """A list of keys, stored once for several joins; a short one goes to every task, so that the other rows stay where they are."""
    checkpoint_root(keys.sparkSession)
    keys = keys.checkpoint(eager=True)
    return F.broadcast(keys) if keys.count() <= KEYS_IN_EVERY_TASK else keys


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, all other rows with a key).

    Keys are counted by a hash, so only that is shuffled. Keys that share one
    count as repeated, which does no harm: whoever gets these rows compares them.
    """
    hashed = df.where(F.col(key).isNotNull()).withColumn("_hash", F.xxhash64(key))
    repeated = key_list(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    return hashed.join(repeated, "_hash", "left_anti").drop("_hash"), hashed.join(repeated, "_hash", "left_semi").drop("_hash")
