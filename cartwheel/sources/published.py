"""Tables whose published files never change.

Every write adds files of its own under ``<path>/files/load=<id>`` and only
then one small entry to ``<path>/published``, naming the dates (or the whole
table) that the new files replace. Readers look that list up once and read
exactly the files that were current then, so

* a result stays readable after the table was refreshed again;
* dates switch to their new content in one step, and a write that fails or is
  refused by its check changes nothing;
* dates that came out empty need no files, only their entry.

Replaced files stay until :func:`replaced_loads` finds them and somebody
deletes them; no job deletes files that another may still read.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENTRY_DDL = "moment bigint, load string, whole boolean, part string, row_count bigint, filled_parts int"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"      # Spark's folder name for a null date
ALL_ROWS = "all"                            # the only part of a table without dates


def _part_name(day: dt.date | None) -> str:
    return NO_DATE if day is None else day.isoformat()


def _count_dates(rows: DataFrame, date_col: str) -> dict:
    return {r[0]: r[1] for r in rows.groupBy(date_col).count().collect()}


def publish(rows: DataFrame, path: str, date_col: str | None = None, dates: Iterable[dt.date | None] | None = None,
            count: Callable[[DataFrame], dict] | None = None, split_dates: bool = False) -> dict:
    """Write ``rows`` and make them current; returns the number of rows per date.

    With ``dates`` only these are replaced (``rows`` must hold no others) and
    those without rows become empty; without, the whole table is replaced.
    ``count`` may check the written rows before they are published: it gets
    them, returns rows per date, and raises to refuse them. A date is written
    by one task, or by several with ``split_dates``, for dates of any size.
    """
    spark = rows.sparkSession
    load = f"n{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    target = f"{path}/files/load={load}"
    if date_col:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.hint("rebalance", date_col) if split_dates else rows.repartition(tasks, date_col)
        dealt.write.partitionBy(date_col).parquet(target)
    else:
        rows.write.parquet(target)
    written = spark.read.schema(rows.schema).parquet(target)
    if date_col:
        counts = (count or (lambda df: _count_dates(df, date_col)))(written)
        parts = {_part_name(day): n for day, n in counts.items()}
        for day in dates or ():
            parts.setdefault(_part_name(day), 0)
    else:
        counts = {None: written.count()}
        parts = {ALL_ROWS: counts[None]}
    filled = sum(n > 0 for n in parts.values())
    now, whole = time.time_ns(), dates is None
    entries = [(now, load, whole, part, n, filled) for part, n in parts.items()] or [(now, load, whole, NO_DATE, 0, 0)]
    spark.createDataFrame(entries, ENTRY_DDL).coalesce(1).write.mode("append").parquet(f"{path}/published")
    return counts


def _latest(spark: SparkSession, path: str) -> list:
    """The newest entry of each date since the whole table was last replaced (one row per date)."""
    try:
        entries = spark.read.schema(ENTRY_DDL).parquet(f"{path}/published")
    except AnalysisException:
        return []
    newest = entries.groupBy("part").agg(
        F.max(F.struct("moment", "load", "row_count", "filled_parts")).alias("last"),
        F.max(F.when(F.col("whole"), F.col("moment"))).alias("replaced")).select("part", "last.*", "replaced").collect()
    since = max((r["replaced"] for r in newest if r["replaced"] is not None), default=0)
    return [r for r in newest if r["moment"] >= since]


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether the table was ever written."""
    return bool(_latest(spark, path))


def date_folders(spark: SparkSession, path: str, date_col: str) -> dict[str, str]:
    """The folder that holds each current date (by its folder name)."""
    return {r["part"]: f"{path}/files/load={r['load']}/{date_col}={r['part']}" for r in _latest(spark, path) if r["row_count"]}


def read_published(spark: SparkSession, path: str, schema: StructType | str, date_col: str | None = None) -> DataFrame:
    """The table as it is now; an unwritten one is empty. Date filters become partition filters."""
    by_load = defaultdict(list)
    for r in _latest(spark, path):
        if r["row_count"]:
            by_load[r["load"], r["filled_parts"]].append(r["part"])
    paths = []
    for (load, filled), parts in by_load.items():
        folder = f"{path}/files/load={load}"
        paths += [folder] if date_col is None or len(parts) == filled else [f"{folder}/{date_col}={p}" for p in parts]
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    return spark.read.schema(empty.schema).option("basePath", f"{path}/files").parquet(*paths).select(*empty.columns)


def replaced_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders of published files that no date uses any more, for whoever reclaims their space."""
    used = {r["load"] for r in _latest(spark, path) if r["row_count"]}
    loads = spark.read.schema(ENTRY_DDL).parquet(f"{path}/published").select("load").distinct().collect()
    return sorted(f"{path}/files/load={r[0]}" for r in loads if r[0] not in used)
