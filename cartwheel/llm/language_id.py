"""Tell the language of texts with a recurrent network that reads bytes.

Two gated recurrent layers read the bytes of a text, one forwards and one
backwards, and together label every position with language probabilities. The
probabilities of all positions are pooled into one result per document, so a
whole text counts, however long. Texts are read in pieces of fixed length, many
at a time, which bounds memory. The network is trained here, in numpy, by
backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.words import text_slices

ship_with_tasks(__name__)

TRAINING_ROWS = 4_000   # documents that the network is trained on, about
TRAINING_PIECES = 64    # of each, drawn from its whole text
PIECE = 64              # bytes read in one go; 0 fills up the last piece
PIECES_AT_ONCE = 4_096  # bounds the memory that a long text needs
STATES = 8              # per direction
UNKNOWN = "und"


@dataclass
class Layer:
    """A gated recurrent layer over byte values; gates are reset, update, candidate.

    Pieces are read side by side, so the last axis of every array is the piece.
    """

    inputs: np.ndarray      # (3 * STATES, 256)
    states: np.ndarray      # (3 * STATES, STATES)

    def run(self, pieces: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each position, (length, STATES, pieces); ``keep`` collects what training needs."""
        n, s, half = pieces.shape[1], STATES, np.float32(0.5)
        state = np.zeros((s, n), dtype=np.float32)
        out = np.empty((len(pieces), s, n), dtype=np.float32)
        for t, chars in enumerate(pieces):
            given, own = self.inputs.take(chars, axis=1), self.states @ state
            gates = given[:2 * s]
            gates += own[:2 * s]
            gates *= half
            np.tanh(gates, out=gates)       # the logistic function, by way of tanh
            gates *= half
            gates += half
            reset, update, fresh = gates[:s], gates[s:], given[2 * s:]
            fresh += reset * own[2 * s:]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, own[2 * s:], reset, update, fresh))
            state = np.subtract(state, fresh, out=out[t])
            state *= update
            state += fresh
        return out

    def gradients(self, pieces: np.ndarray, keep: list, pull: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights, given those of the states at each position."""
        g_given = np.empty((3 * STATES, *pieces.shape), dtype=np.float32)
        g_states, carry = np.zeros_like(self.states), np.zeros_like(pull[0])
        for t in range(len(pieces) - 1, -1, -1):
            before, own, reset, update, fresh = keep[t]
            g = carry + pull[t]
            g_fresh = g * (1 - update) * (1 - fresh ** 2)
            g_update = g * (before - fresh) * update * (1 - update)
            g_reset = g_fresh * own * reset * (1 - reset)
            g_given[:, t] = np.concatenate([g_reset, g_update, g_fresh])
            g_own = np.concatenate([g_reset, g_update, g_fresh * reset])
            g_states += g_own @ before.T
            carry = g * update + self.states.T @ g_own
        chars = pieces.reshape(-1)
        g_inputs = [np.bincount(chars, weights=row.reshape(-1), minlength=256) for row in g_given]
        return [np.stack(g_inputs).astype(np.float32), g_states]


@dataclass
class LanguageModel:
    """Forward and backward layer with a shared output per position."""

    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray      # (languages, 2 * STATES + 1)

    def positions(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, (length, languages, pieces)."""
        logits = self.output[:, :-1] @ states
        logits += self.output[:, -1:]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def read(self, pieces: np.ndarray, keep: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
        """States of both layers at every position."""
        return np.concatenate([self.forward.run(pieces, keep[0]), self.backward.run(pieces[::-1], keep[1])[::-1]], axis=1)


def train(pieces: np.ndarray, targets: np.ndarray, languages: list[str], steps: int = 300, batch: int = 192,
          rate: float = 0.01, seed: int = 3) -> LanguageModel:
    """Train on pieces (n, PIECE) of bytes, each with the index of its language."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, Layer(draw(3 * STATES, 256), draw(3 * STATES, STATES)),
                          Layer(draw(3 * STATES, 256), draw(3 * STATES, STATES)), draw(len(languages), 2 * STATES + 1))
    weights = [model.forward.inputs, model.forward.states, model.backward.inputs, model.backward.states, model.output]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.bincount(targets, minlength=len(languages)) / max(1, len(targets))
    for step in range(1, steps + 1 if len(pieces) and len(languages) > 1 else 1):
        pick = rng.integers(0, len(pieces), batch)
        text, goal = np.ascontiguousarray(pieces[pick].T), targets[pick]
        kept: tuple[list, list] = ([], [])
        states = model.read(text, kept)
        error = model.positions(states)
        error[:, goal, np.arange(batch)] -= 1
        error *= ((text != 0) / np.maximum(share[goal], 1e-3) / len(languages) / text.size).astype(np.float32)[:, None]
        pull = model.output[:, :-1].T @ error
        grads = [*model.forward.gradients(text, kept[0], pull[:, :STATES]),
                 *model.backward.gradients(text[::-1], kept[1], pull[::-1, STATES:]),
                 np.hstack([(error @ states.transpose(0, 2, 1)).sum(axis=0), error.sum(axis=(0, 2))[:, None]])]
        for w, g, m, v in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * min(1, 3 - 3 * step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on about ``rows`` documents with ``text`` and ``lang``, chosen by a hash.

    Every language gets an equal part of the sample, so rare ones are learned
    too. Of each document some short pieces are read, spread over its whole
    text. With no language known, the model calls every text unknown.
    """
    known = docs.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    part = counts.select(F.col("lang").alias("_lang"), (F.lit(rows) / F.count(F.lit(1)).over(Window.partitionBy()) / F.col("n")).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 34) / (1 << 30)
    chosen = known.join(F.broadcast(part), F.col("lang") == F.col("_lang")).where(chance < F.col("share"))     # one row per language
    # As many pieces as the text has, at most; each starts somewhere in its own stretch.
    drawn = F.expr(f"""transform(sequence(0, least({TRAINING_PIECES}, (length(text) + {PIECE - 1}) div {PIECE}) - 1), i -> substring(text,
        cast(1 + i * length(text) div least({TRAINING_PIECES}, (length(text) + {PIECE - 1}) div {PIECE}) AS int), {PIECE}))""")
    sample = chosen.select("doc_id", "lang", drawn.alias("pieces")).collect()
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["pieces"]))
    languages = sorted({r["lang"] for r in sample})
    pieces, targets = [], []
    for row in sample:
        data = [np.frombuffer(text.encode("utf-8")[:PIECE].ljust(PIECE, b"\0"), dtype=np.uint8) for text in row["pieces"]]
        pieces += data
        targets += [languages.index(row["lang"])] * len(data)
    text = np.stack(pieces) if pieces else np.zeros((0, PIECE), np.uint8)
    return train(text, np.array(targets, dtype=np.int64), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred`` and ``score``, its pooled probability.

    Only the text is read. A text that is null or has no letter is ``und``
    with score 0. One row per input row; an empty table gives an empty result.
    """
    # Plain arrays, so that workers need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def identify(batches):
        languages, forward, backward, output = shared.value
        own = LanguageModel(languages, Layer(*forward), Layer(*backward), output)
        for batch in batches:
            texts = batch.column("text")
            found, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for part in text_slices(texts):
                sizes = np.diff(part.bounds)
                counts = -(-sizes // PIECE)
                first = np.concatenate([[0], np.cumsum(counts)])
                padded = np.zeros(first[-1] * PIECE, dtype=np.uint8)
                padded[np.arange(len(part.data)) + np.repeat(first[:-1] * PIECE - part.bounds[:-1], sizes)] = part.data
                pieces = np.ascontiguousarray(padded.reshape(-1, PIECE).T)
                if not own.languages or not pieces.size:
                    continue
                sums = np.zeros((len(own.languages), pieces.shape[1] + 1))
                for lo in range(0, pieces.shape[1], PIECES_AT_ONCE):
                    some = np.ascontiguousarray(pieces[:, lo:lo + PIECES_AT_ONCE])
                    labels = own.positions(own.read(some))
                    labels *= (some != 0)[:, None]
                    sums[:, lo + 1:lo + 1 + some.shape[1]] = labels.sum(axis=0)
                np.cumsum(sums, axis=1, out=sums)
                for i in np.flatnonzero(sizes).tolist():
                    pooled = sums[:, first[i + 1]] - sums[:, first[i]]
                    if pooled.sum() > 0 and any(map(str.isalpha, texts[part.first + i].as_py())):
                        found[part.first + i] = own.languages[int(pooled.argmax())]
                        scores[part.first + i] = pooled.max() / pooled.sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found, pa.string()),
                                              pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all ``documents``; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    return identify_languages(docs, learn_languages(docs.where(fold != 0))).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")
