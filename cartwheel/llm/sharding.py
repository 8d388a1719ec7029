"""Spread documents over shards of nearly equal size, keeping equal texts together.

Longest processing time first: the largest group goes to the least loaded
shard, then the next one, with the loads in a heap. Only groups that hold a
noticeable part of a shard are scheduled one by one; there can't be many of
them, whatever the size of the input. All smaller groups are first gathered
by hash into a fixed number of bins, which are scheduled like groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.links import saved

PARTS = 256             # a group larger than 1/PARTS of a shard is scheduled alone
ROWS_PER_RUN = 20_000   # rows that one task numbers at a time, about


def longest_first(loads: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard per key for (key, size) pairs, by longest processing time first."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(loads, key=lambda load: (-load[1], load[0])):
        used, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (used + size, shard))
    return placed


def _plan(spark: SparkSession, placed: dict[int, int], key: str, value: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(placed.items()), f"{key} bigint, {value} int"))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and a slot in it.

    ``docs`` has ``doc_id`` and ``text``. All its columns are returned in the
    struct ``doc``, with ``size`` (UTF-8 bytes of the text plus 1), ``shard``
    (from 0) and ``slot`` (0, 1, 2, ... without gaps in each shard). Documents
    with equal texts, null ones included, share a shard. Sizes of shards come
    out nearly equal unless one group of equal texts is larger than a shard.

    Reruns agree. Rows without an id and repeated rows get slots of their own.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("doc"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                        F.xxhash64("text").alias("group"))
    groups = saved(sized.groupBy("group").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    total, rows = groups.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    bins = shards * PARTS
    is_large = F.col("bytes") > total // bins
    large = [tuple(r) for r in groups.where(is_large).select("group", "bytes").collect()]
    small = groups.where(~is_large).groupBy(F.pmod("group", F.lit(bins)).alias("bin")).agg(F.sum("bytes")).collect()
    # Bins take keys from 0, large groups the ones after, so one schedule holds both.
    keys = {group: bins + i for i, (group, _) in enumerate(sorted(large))}
    placed = longest_first([*((r[0], r[1]) for r in small), *((keys[g], size) for g, size in large)], shards)
    alone = _plan(spark, {g: placed[k] for g, k in keys.items()}, "group", "own_shard")
    binned = _plan(spark, {k: s for k, s in placed.items() if k < bins}, "bin", "bin_shard")
    runs = max(1, rows // shards // ROWS_PER_RUN)
    sharded = (sized.withColumn("bin", F.pmod("group", F.lit(bins))).join(alone, "group", "left").join(binned, "bin", "left")
               .withColumn("shard", F.coalesce("own_shard", "bin_shard"))
               .withColumn("run", F.pmod(F.xxhash64("doc.doc_id", "group"), F.lit(runs))))
    # Rows are numbered in many short runs per shard; each run starts where the ones before end.
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sharded.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    in_run = Window.partitionBy("shard", "run").orderBy("doc.doc_id", "group")
    return (sharded.withColumn("nth", F.row_number().over(in_run)).join(starts, ["shard", "run"])
            .select("doc", "size", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), 16)
    return placed.select("doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
