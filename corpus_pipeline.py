"""Prepare a text collection for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it
keeps; between stages they are written as Parquet, so a stage reads a table
and never repeats earlier work. The last stage places the documents in shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import decontamination, ngram_join, sharding, source_mix, toxicity
from cartwheel.session import checkpoint_root, run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents scored as toxic for their language."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity 0.8)."""
    return ngram_join.one_per_group(docs, shingle_words=5, min_percent=80)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents once, twice or not at all so that sources meet their weights."""
    return source_mix.mixed_documents(docs, [3, 1, 2])


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``: 16 shards of nearly equal bytes.

    Columns of these names that the documents already had are replaced.
    """
    added = ["size", "shard", "slot"]
    return sharding.assign_shards(docs, 16).select(*[f"doc.`{c}`" for c in docs.columns if c not in added], *added)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaked_benchmarks),
    ("source_mix", mix_by_source),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``root``.

    What each stage keeps is written under the shared checkpoint folder, in a
    new folder per run that the caller may delete once the result is stored.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{run_id()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
