"""Remove passages that an earlier document already has.

A passage is a window of consecutive words. Hashing every window of a corpus
would move more bytes than the corpus holds, so windows grow level by level:
a window can only repeat if every shorter one inside it repeats, so only
windows repeated at one length are extended to (about) twice that length.

* First level, less than half the base length: of every base window only its
  smallest seed window is looked up. The choice depends on the words alone, so
  two documents with a common passage choose the same ones.
* Base level: only windows around a repeated seed are hashed and looked up.
* Longer passages: a window of twice the length is two adjacent repeated
  windows, so further levels join the repeated windows with themselves and
  never read text again. They end when the wanted length is reached or no
  candidates survive.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.links import saved
from cartwheel.llm.repeats import may_repeat, repeated_codes
from cartwheel.llm.words import distinct, mix, signed, split_words, text_slices, window_hashes

ship_with_tasks(__name__)

BASE_WORDS = 13
SEED_WORDS = 5


def smallest_seeds(hashes: np.ndarray, base: int) -> np.ndarray:
    """For each window of ``base`` words the smallest code of the seed windows in it."""
    size = min(SEED_WORDS, -(-base // 2))
    codes, span, reach = window_hashes(hashes, size), base - size + 1, 1
    while reach < span:                 # minimum of ``reach`` neighbours, doubling it
        step = min(reach, span - reach)
        if len(codes) <= step:
            return codes[:0]
        codes = np.minimum(codes[:-step], codes[step:])
        reach += step
    return codes


def _document_windows(batch: pa.RecordBatch, base: int):
    """Yield (row, words, codes of base windows, their smallest seeds) per text."""
    for part in text_slices(batch.column("text")):
        words = split_words(part)
        codes, seeds = window_hashes(words.hashes, base), smallest_seeds(words.hashes, base)
        first = words.first.tolist()
        for i in range(part.rows):
            lo, hi = first[i], first[i + 1]
            last = max(lo, hi - base + 1)
            yield part.first + i, words.hashes[lo:hi], codes[lo:last], seeds[lo:last]


def _prints(texts: DataFrame, base: int) -> DataFrame:
    """Per row the word count and a 128-bit print of the word sequence."""

    def describe(batches):
        for batch in batches:
            n = batch.num_rows
            counts, low, high = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for row, hashes, _, _ in _document_windows(batch, base):
                counts[row] = len(hashes)
                order = np.arange(1, len(hashes) + 1, dtype=np.uint64)
                low[row] = mix(hashes + order).sum(dtype=np.uint64)
                high[row] = mix(hashes ^ mix(order)).sum(dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts), pa.array(signed(low)), pa.array(signed(high))],
                ["doc_id", "text_key", "n_words", "low", "high"])

    return saved(texts.mapInArrow(describe, "doc_id bigint, text_key bigint, n_words bigint, low bigint, high bigint"))


def _batch_seeds(batch: pa.RecordBatch, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of the chosen seed windows, each once per text."""
    rows, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, _, _, seeds in _document_windows(batch, base):
        if len(seeds):
            codes.append(distinct(seeds))
            rows.append(np.full(len(codes[-1]), row))
    return np.concatenate(rows), np.concatenate(codes)


def _seeds(texts: DataFrame, base: int) -> DataFrame:
    """The chosen seed windows that may be shared: ``doc_id``, ``text_key``, ``code``."""
    known = texts.where("doc_id IS NOT NULL")
    repeated = repeated_codes(known.select("text"), lambda batch: _batch_seeds(batch, base)[1])
    shared = texts.sparkSession.sparkContext.broadcast(repeated)

    def choose(batches):
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text_key").to_numpy()
            rows, codes = _batch_seeds(batch, base)
            kept = may_repeat(shared.value, codes)      # most seeds occur once and are dropped unsent
            rows, codes = rows[kept], codes[kept]
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows].astype(np.int64)), pa.array(keys[rows]), pa.array(signed(codes))],
                                             ["doc_id", "text_key", "code"])

    return known.mapInArrow(choose, "doc_id bigint, text_key bigint, code bigint")


def _repeated(windows: DataFrame) -> DataFrame:
    """The windows whose ``code`` occurs in several documents, with the first of these."""
    codes = (windows.groupBy("code").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
             .where("first_doc < last_doc").select("code", "first_doc"))
    return windows.join(codes, "code")


def repeated_windows(texts: DataFrame, originals: DataFrame, window_words: int) -> DataFrame:
    """Windows that also start in a document with a smaller id: ``doc_id``, ``variant``, ``place``.

    Only the texts named in ``originals`` (``doc_id``, ``text_key``, ``variant``)
    are compared. ``variant`` tells texts of one id apart and is 0 for nearly
    all, so it adds little to what is shuffled; ``place`` counts words from 0.
    """
    base = min(window_words, BASE_WORDS)
    seeds = _seeds(texts, base)
    # Copies of one text alone don't make its windows worth extending.
    several = (seeds.groupBy("code").agg(F.min("text_key").alias("one"), F.max("text_key").alias("other"))
               .where("one <> other").select("code"))
    alive = (seeds.select("doc_id", "code").join(several, "code").groupBy("doc_id").agg(F.collect_set("code").alias("alive"))
             .join(originals, "doc_id"))

    def extend(batches):
        for batch in batches:
            ids, variants = batch.column("doc_id").to_pylist(), batch.column("variant").to_pylist()
            alive_codes = batch.column("alive")
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pc.if_else(
                alive_codes.is_valid(), batch.column("text"), pa.scalar(None, batch.column("text").type)))
            for row, _, codes, seeds in _document_windows(batch, base):
                places = np.flatnonzero(np.isin(signed(seeds), alive_codes[row].values.to_numpy())) if len(seeds) else ()
                if len(places):
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(np.full(len(places), ids[row], dtype=np.int64)),
                        "variant": pa.array(np.full(len(places), variants[row], dtype=np.int64)),
                        "place": pa.array(places.astype(np.int32)),
                        "code": pa.array(signed(codes[places]))})

    # A left join, like the final one: both then use the same shuffled copy of the texts.
    found = _repeated(texts.join(alive, ["doc_id", "text_key"], "left").select("doc_id", "variant", "text", "alive")
                      .mapInArrow(extend, "doc_id bigint, variant bigint, place int, code bigint"))
    length = base
    while length < window_words:
        found = saved(found.select("doc_id", "variant", "place", "code"))
        if found.isEmpty():
            return found.select("doc_id", "variant", "place")
        step = min(length, window_words - length)
        after = found.select("doc_id", "variant", (F.col("place") - step).alias("place"), F.col("code").alias("next"))
        found = _repeated(found.join(after, ["doc_id", "variant", "place"])
                          .select("doc_id", "variant", "place", F.xxhash64("code", "next").alias("code")))
        length += step
    return found.where("first_doc < doc_id").select("doc_id", "variant", "place")


def remove_repeated_passages(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Cut every word covered by a window that also starts in an earlier document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the kept words joined by single spaces. Windows are judged on the input:
    what is cut from one document still counts as its passage. The smallest
    id that has a passage keeps it, even when it repeats there.

    Null texts have no words (``text`` is then empty), texts shorter than a
    window are never cut. Rows that share an id are one document and never cut
    each other. Rows without an id are returned uncut and cut nothing. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    profiles = _prints(texts, min(window_words, BASE_WORDS))
    known = profiles.where(f"doc_id IS NOT NULL AND n_words >= {window_words}")
    words = ["n_words", "low", "high"]
    first = known.groupBy(*words).agg(F.min("doc_id").alias("first_id"))
    known = known.join(first, words)
    copies = known.where("doc_id > first_id").select("doc_id", "text_key", F.lit(True).alias("copied")).distinct()
    originals = known.where("doc_id = first_id").select("doc_id", "text_key").distinct()
    main = originals.groupBy("doc_id").agg(F.min("text_key").alias("main_key"))
    variant = F.when(F.col("text_key") == F.col("main_key"), 0).otherwise(F.col("text_key"))
    originals = saved(originals.join(main, "doc_id").select("doc_id", "text_key", variant.alias("variant")))
    places = (repeated_windows(texts, originals, window_words).groupBy("doc_id", "variant")
              .agg(F.collect_set("place").alias("places")).join(originals, ["doc_id", "variant"])
              .select("doc_id", "text_key", "places"))
    cuts = places.withColumn("copied", F.lit(False)).unionByName(copies, allowMissingColumns=True)

    def cut(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            places, copied = batch.column("places"), batch.column("copied").to_pylist()
            for row, raw in enumerate(batch.column("text").cast(pa.binary())):
                words = (raw.as_py() or b"").split()
                counts.append(len(words))
                if copied[row]:
                    words = []
                elif places[row].is_valid:
                    starts = places[row].values.to_numpy()
                    steps = np.bincount(starts, minlength=len(words) + 1)
                    steps -= np.bincount(starts + window_words, minlength=len(words) + 1)
                    words = list(compress(words, (np.cumsum(steps)[:-1] == 0).tolist()))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return (texts.join(cuts, ["doc_id", "text_key"], "left").select("doc_id", "text", "places", "copied")
            .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut repeated 13-word passages from all ``documents``; the kept text as a digest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"), window_words=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
