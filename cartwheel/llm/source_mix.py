"""Mix sources to target weights by taking documents up to a hash threshold.

Every document has a fixed pseudo-random place in its source. A source whose
target is 1.3 times its size takes all its documents once and those below a
threshold once more. The threshold is found without sorting: words are summed
by source and hash range, the range where the running sum crosses the budget
is the only one looked at in finer steps, and the last step leaves one place.
Everything is DataFrame work; only sums per source and range are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.links import saved
from cartwheel.llm.words import WORD_PATTERN

LEVELS = 3          # nested histograms
LEVEL_BITS = 14     # ranges per histogram: 2^14


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most_repeats: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source with ``source`` and ``source_size``. The
    weights go to the sources in code point order, null last, repeating. They
    share ``budget`` times all words; no source gets more than
    ``most_repeats`` times its size, and what it can't take is shared among
    the others by weight.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    rows = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
            .withColumn("cap", F.col("source_size") * float(most_repeats))
            .withColumn("total", F.sum("source_size").over(everything) * float(budget)))
    # A source is full if the level that it and all later ones would share reaches its cap.
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("full", F.col("cap") / F.col("weight") <= (F.col("total") - before) / later)
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everything)
    shares = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / F.nullif(shares, F.lit(0.0)))
    return rows.select("source", "source_size", target.alias("target"))


def _thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of everything (``copies``) and the ``limit`` below which one more is taken."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("copies", copies.cast("int"))
            .withColumn("need", F.col("target") - F.col("copies") * F.col("source_size"))
            .withColumn("limit", F.lit(0).cast("bigint")))
    for level in range(1, LEVELS + 1):
        rest = (LEVELS - level) * LEVEL_BITS
        bounds = plan.select(F.col("source").alias("_source"), "limit", "need")
        inside = (places.join(bounds, F.col("source").eqNullSafe(F.col("_source")))
                  .where(F.shiftright("place", rest + LEVEL_BITS) == F.shiftright("limit", rest + LEVEL_BITS)))
        sums = inside.groupBy("source", "need", F.shiftright("place", rest).alias("range")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("below", F.coalesce(F.sum("words").over(order), F.lit(0)))
        # The last step may take the document on the border if that comes nearer to the target.
        fits = F.col("need") >= F.col("below") + (F.col("words") if rest else F.col("words") / 2)
        step = (sums.groupBy(F.col("source").alias("_source"))
                .agg(F.min(F.when(~fits, F.struct("range", "below"))).alias("border"),
                     F.max("range").alias("last"), F.sum("words").alias("all")))
        # With no border every range fits: the limit lies just above the last one.
        plan = (plan.join(step, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumn("limit", F.coalesce(F.shiftleft(F.coalesce("border.range", F.col("last") + 1), rest), "limit"))
                .withColumn("need", F.col("need") - F.coalesce("border.below", "all", F.lit(0)))
                .select("source", "source_size", "target", "copies", "need", "limit"))
        plan = saved(plan)
    # Where whole copies meet the target, texts without words aren't taken once more either.
    partly = F.col("target") > F.col("copies") * F.col("source_size")
    return plan.drop("need").withColumn("limit", F.when(partly, F.col("limit")).otherwise(0))


def mix_sources(docs: DataFrame, weights: list[float], budget: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """Decide how often each document is taken so that sources meet their weights.

    ``docs`` has ``doc_id``, ``text`` and ``source``. All its columns are
    returned with, in ``mix``, a struct of ``size`` (words), ``source_size``,
    ``target`` (words to take from its source) and ``copies`` (0 or more, at
    most ``most_repeats`` for whole numbers). The choice depends only on ids,
    texts and sizes, so reruns agree. ``docs`` must have no column ``mix``.

    Null sources form one source, null texts have no words, rows without an id
    are placed by their text. Equal rows share one place and are taken alike.
    An empty table gives an empty result.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text")), 64 - LEVELS * LEVEL_BITS)
    placed = docs.select(F.struct("*").alias("_doc"), "source", word_count(F.col("text")).alias("_size"), place.alias("_place"))
    places = saved(placed.select("source", F.col("_size").alias("size"), F.col("_place").alias("place")))
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = _thresholds(places, source_targets(sizes, weights, budget, most_repeats))
    plan = plan.select(F.struct("*").alias("_plan"))
    copies = F.col("_plan.copies") + (F.col("_place") < F.col("_plan.limit")).cast("int")
    return (placed.join(plan, placed["source"].eqNullSafe(F.col("_plan.source")))
            .select("_doc.*", F.struct(F.col("_size").alias("size"), "_plan.source_size", "_plan.target", copies.alias("copies"))
                    .alias("mix")))


def mixed_documents(docs: DataFrame, weights: list[float], budget: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("doc"))
    mixed = mix_sources(packed, weights, budget, most_repeats).where("mix.copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("doc.*")


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all ``documents`` with source weights 3, 1, 2 to 150% of their words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, [3, 1, 2])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
