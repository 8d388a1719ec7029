"""Score texts for toxicity with a small convolutional network.

Words are hashed into two embedding tables whose vectors are added, so that a
clean word is only mistaken for a toxic one if it collides in both. Filters of
several widths run over the embedded words; for each filter the strongest
response anywhere in the text counts, so one insult in a long document is seen
and no text has to be cut. The network is trained here, in numpy, on a bounded
sample of labelled documents; scoring runs inside the Spark tasks.

A score of 0.7 is the best cut over all training texts. As texts of different
languages may need different cuts, thresholds are also calibrated by language.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.words import split_words, text_slices, without_punctuation

ship_with_tasks(__name__)

TRAINING_ROWS = 8_000   # labelled documents that the network is trained on, at most
BUCKET_BITS = 16
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8             # per width
CUT = 0.7


def word_buckets(texts: pa.Array):
    """Yield (row, buckets) per text: for each word its row in either table."""
    for part in text_slices(texts):
        words = split_words(without_punctuation(part)[0], lower=True)
        low = (words.hashes & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
        high = (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        both = np.stack([low, high + (1 << BUCKET_BITS)], axis=1)
        for i in range(part.rows):
            yield part.first + i, both[words.first[i]:words.first[i + 1]]


@dataclass
class TextClassifier:
    """Hashed embeddings, convolutions, max pooling and a logistic output."""

    embedding: np.ndarray
    filters: list[np.ndarray]           # per width: (width * DIMENSIONS, FILTERS)
    offsets: np.ndarray                 # per filter
    output: np.ndarray                  # per filter, then the constant
    cut: float = 0.0
    scale: float = 1.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter and the word where its window starts."""
        words = self.embedding[buckets].sum(axis=1)
        most, spots = [], []
        for width, weights in zip(WIDTHS, self.filters):
            padded = words if len(words) >= width else np.vstack([words, np.zeros((width - len(words), DIMENSIONS), np.float32)])
            n = len(padded) - width + 1
            reply = sum(padded[k:k + n] @ weights[k * DIMENSIONS:(k + 1) * DIMENSIONS] for k in range(width))
            spots.append(reply.argmax(axis=0))
            most.append(reply[spots[-1], np.arange(FILTERS)])
        return np.concatenate(most) + self.offsets, np.concatenate(spots)

    def raw(self, buckets: np.ndarray) -> float:
        reply, _ = self.responses(buckets)
        return float(np.maximum(reply, 0) @ self.output[:-1] + self.output[-1])

    def score(self, raw: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the best cut of the raw values lies at ``CUT``."""
        return 1 / (1 + np.exp(-np.clip((np.asarray(raw) - self.cut) * self.scale + np.log(CUT / (1 - CUT)), -30, 30)))


def _evidence(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per bucket, how much more often it occurs in toxic texts (log odds, shrunk when rare)."""
    counts = np.zeros((2, 2 << BUCKET_BITS))
    for buckets, label in zip(texts, labels):
        counts[int(label), np.unique(buckets)] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()]) + 1.0
    expected = counts.sum(axis=0) / totals.sum()
    prior = 2.0
    return np.log((counts[1] + prior * totals[1] * (expected + 1 / totals.sum())) / (totals[1] * (1 + prior))) - \
        np.log((counts[0] + prior * totals[0] * (expected + 1 / totals.sum())) / (totals[0] * (1 + prior)))


def best_cut(raw: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1, in the middle of the gap it lies in."""
    order = np.argsort(-raw, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(raw) + 1) + max(1, labels.sum()))
    ends = np.append(raw[order][1:] < raw[order][:-1], True)
    k = int(np.where(ends, f1, -1).argmax())
    return float(raw[order][k] + raw[order][min(k + 1, len(raw) - 1)]) / 2


def train(texts: list[np.ndarray], labels: np.ndarray, langs: list[str | None], epochs: int = 6, batch: int = 32,
          rate: float = 0.03, seed: int = 5) -> TextClassifier:
    """Train on bucket arrays with labels 0 and 1, then calibrate the cuts."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, dtype=np.int64)
    count = FILTERS * len(WIDTHS)
    embedding = rng.normal(0, 0.02, (2 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    embedding[:, 0] = _evidence(texts, labels) if len(texts) else 0
    filters = [rng.normal(0, 0.1, (width * DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[0] += 0.5
    model = TextClassifier(embedding, filters, np.full(count, -0.3, np.float32), np.full(count + 1, 0.1, np.float32))
    squares = {"embedding": np.full(len(embedding), 1e-2), "filters": [np.full_like(w, 1e-2) for w in filters],
               "offsets": np.full(count, 1e-2), "output": np.full(count + 1, 1e-2)}
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * max(1, len(labels))

    def descend(values, grads, past):
        past += grads ** 2
        values -= (rate * grads / np.sqrt(past)).astype(np.float32)

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), batch):
            g_out, g_off = np.zeros(count + 1), np.zeros(count)
            g_filters, touched, pulls = [np.zeros_like(w) for w in filters], [], []
            for k in order[lo:lo + batch].tolist():
                buckets = texts[k]
                reply, spots = model.responses(buckets)
                active = np.maximum(reply, 0)
                error = weight[k] * (1 / (1 + np.exp(-np.clip(active @ model.output[:-1] + model.output[-1], -30, 30))) - labels[k])
                g_out += error * np.append(active, 1)
                back = error * model.output[:-1] * (reply > 0)
                g_off += back
                for w, width in enumerate(WIDTHS):
                    own = slice(w * FILTERS, (w + 1) * FILTERS)
                    for step in range(width):
                        at = spots[own] + step
                        live = np.flatnonzero((at < len(buckets)) & (back[own] != 0))
                        if len(live):
                            rows = slice(step * DIMENSIONS, (step + 1) * DIMENSIONS)
                            pair = buckets[at[live]]
                            g_filters[w][rows, live] += embedding[pair].sum(axis=1).T * back[own][live]
                            touched.append(pair)
                            pulls.append(filters[w][rows, live].T * back[own][live][:, None])
            n = min(batch, len(order) - lo)
            descend(model.output, g_out / n + 1e-4 * model.output, squares["output"])
            descend(model.offsets, g_off / n, squares["offsets"])
            for w in range(len(WIDTHS)):
                descend(filters[w], g_filters[w] / n, squares["filters"][w])
            if touched:
                rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                pull = np.zeros((len(rows), DIMENSIONS))
                np.add.at(pull, place.reshape(-1, 2), np.concatenate(pulls)[:, None, :] / n)
                squares["embedding"][rows] += (pull ** 2).mean(axis=1)
                embedding[rows] -= (0.3 * rate * pull / np.sqrt(squares["embedding"][rows])[:, None]).astype(np.float32)
    if len(texts) and 0 < labels.sum() < len(labels):
        raw = np.array([model.raw(t) for t in texts])
        model.cut = best_cut(raw, labels)
        model.scale = 4 / max(1e-3, raw[labels == 1].mean() - raw[labels == 0].mean())
        scores = model.score(raw)
        for lang in sorted({lang for lang in langs if lang is not None}):
            own = np.array([x == lang for x in langs])
            if min(labels[own].sum(), (1 - labels[own]).sum()) >= 20:
                model.thresholds[lang] = float(np.clip(best_cut(scores[own], labels[own]), 0.5, 0.9))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextClassifier:
    """Train on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are left out, and a
    document with both labels counts as toxic. Without labelled documents the
    network gives every text the same score.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    known = docs.select("doc_id", "text", lang.alias("lang")).join(F.broadcast(chosen), "doc_id")

    def buckets(batches):
        for batch in batches:
            values = [None] * batch.num_rows
            for row, found in word_buckets(batch.column("text")):
                values[row] = found.astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int32()),
                                              batch.column("lang"), pa.array(values, pa.binary())],
                                             ["doc_id", "toxic", "lang", "words"])

    found = known.mapInArrow(buckets, "doc_id bigint, toxic int, lang string, words binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["words"]))
    texts = [np.frombuffer(r["words"], dtype=np.int32).reshape(-1, 2) for r in found]
    return train(texts, np.array([r["toxic"] > 0 for r in found], dtype=np.int64), [r["lang"] for r in found])


def score_toxicity(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """All columns of ``docs`` in the struct ``doc``, and ``score`` from 0 to 1.

    Only the text is read. Null, empty and wordless texts get the score of an
    empty text. An empty table gives an empty result.
    """
    # Plain arrays, so that workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score(batches):
        own = TextClassifier(*shared.value)
        for batch in batches:
            raw = np.zeros(batch.num_rows)
            for row, buckets in word_buckets(batch.column("text")):
                raw[row] = own.raw(buckets)
            rest = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema))
            yield pa.RecordBatch.from_arrays([rest, pa.array(own.score(raw))], ["doc", "score"])

    schema = docs.select(F.struct("*").alias("doc"), F.lit(0.0).cast("double").alias("score")).schema
    return docs.mapInArrow(score, schema)


def without_toxic(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Documents below the threshold of their language, with all their columns."""
    cut = F.lit(CUT)
    for lang, threshold in model.thresholds.items():
        cut = F.when(F.col("doc.lang") == lang, F.lit(threshold)).otherwise(cut)
    return score_toxicity(docs, model).where(F.col("score") < cut).select("doc.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents``; a third of the ids is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = learn_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(fold != 1))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", F.coalesce(F.crc32(F.col("doc.doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
