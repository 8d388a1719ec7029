"""Look along an order without gathering a group, or the table, in one task.

A window function moves each group into one task, however large it is. Here
rows are dealt out by ranges of group and order instead. Every task looks
along its own rows; what lies beyond its border comes from a table with one
or two rows per task, because only groups at a border continue in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def _in_ranges(df: DataFrame, keys: list) -> DataFrame:
    """Rows dealt out by ranges of ``keys``, stored because the ranges are sampled."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)


def with_next(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str, name: str,
              backwards: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the nearest later row of the group that has one.

    With ``backwards`` the nearest earlier row counts. Groups and order must
    not be null, and no two rows of a group may share their place in the order.
    """
    df = _in_ranges(df, [*group_cols, *order_cols])
    # The frame runs from the far end to the row before, so the last value seen is the nearest.
    far_first = [F.col(c) if backwards else F.desc(c) for c in order_cols]
    seen = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn(name, F.last(value, ignorenulls=True).over(seen(["_task", *group_cols], far_first)))
    group = F.struct(*group_cols)
    edges = (df.groupBy("_task").agg(F.min(group).alias("low"), F.max(group).alias("high"))
             .select("_task", F.explode(F.array_distinct(F.array("low", "high"))).alias("_g")))
    spread = edges.groupBy("_g").count().where("count > 1").select("_g.*")      # at most one per task
    place = F.when(F.col(value).isNotNull(), F.struct(*order_cols))
    nearest = (F.max_by if backwards else F.min_by)(value, place)
    border = (df.join(F.broadcast(spread), group_cols, "left_semi").groupBy("_task", *group_cols).agg(nearest.alias("_first")))
    task = F.col("_task") if backwards else F.desc("_task")
    border = border.withColumn("_beyond", F.last("_first", ignorenulls=True).over(seen(group_cols, [task]))).drop("_first")
    return (rows.join(F.broadcast(border), ["_task", *group_cols], "left")
            .withColumn(name, F.coalesce(name, "_beyond")).drop("_task", "_beyond"))


def with_running_max(df: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` among this row and all before it."""
    df = _in_ranges(df.withColumn("_value", value), [order_col])
    so_far = Window.partitionBy("_task").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    tasks = df.groupBy("_task").agg(F.max("_value").alias("_most"))
    before = Window.partitionBy(F.lit(0)).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)      # one row per task
    tasks = tasks.select("_task", F.max("_most").over(before).alias("_before"))
    return (df.withColumn(name, F.max("_value").over(so_far)).join(F.broadcast(tasks), "_task")
            .withColumn(name, F.greatest(name, "_before")).drop("_task", "_value", "_before"))
