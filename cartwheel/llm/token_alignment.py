"""Align the tokens of two tokenizers over the same texts, and count what stands for what.

Both tokenizers cut the same bytes, so the ends of their tokens are two
increasing lists. Where both end, a group of matching tokens ends. Most tokens
match one to one, which shows as equal ends at a constant shift between the
two indexes: such a stretch is measured by comparing ever longer pieces of the
lists, doubling while they agree and halving where they stop, and is skipped
as a whole. The few tokens up to the next common end form an irregular group;
they are walked one by one and leave a new shift.

Neither tokenizer joins a word to the space after it, so both cut there, and
texts align as their words do. Each block of texts therefore strings its
distinct words together and aligns these once.

The links found (pairs of tokens whose bytes overlap) are counted over the
whole corpus. Each block numbers its distinct pairs, so that only these, not
every occurrence, are shuffled to be counted, and the counts come back to the
block that asked for them.
"""

from __future__ import annotations

import hashlib
import os
import re
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.token_counts import PRE_TOKEN, read_ranks
from cartwheel.session import checkpoint_root, run_id

ship_with_tasks(__name__)

BLOCK_BYTES = 1 << 23     # text whose pairs are numbered together, about
STRING_WORDS = 10_000     # distinct words strung together
PAIR = 1 << 32            # a pair of ids as one number: first * PAIR + second


_WORD_END = re.compile(r"(?<=\S)(?= )")
_SPACES = re.compile(r"\s ")


def words_of(text: str) -> list[str]:
    """A text cut before each space that follows a word; these spaces are left out."""
    if _SPACES.search(text) or text[:1] == " ":
        return [part[1:] for part in _WORD_END.split(f" {text}")]
    return text.split(" ")


def piece_tokens(model) -> list[bytes]:
    """Bytes of every id of a sentence-piece model; U+2581 stands for a space."""
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]


def align(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups end: how many tokens of either list lie before each common end.

    Both lists of ends must stop at the same byte.
    """
    closed_a, closed_b = [], []
    i, j, total = 0, 0, len(ends_a)
    while i < total:
        x, y = ends_a[i], ends_b[j]
        if x == y:
            n, step = 1, 4
            while i + n + step <= total and ends_a[i + n:i + n + step] == ends_b[j + n:j + n + step]:
                n, step = n + step, 2 * step
            while step > 1:
                step //= 2
                if i + n + step <= total and ends_a[i + n:i + n + step] == ends_b[j + n:j + n + step]:
                    n += step
            closed_a += range(i + 1, i + n + 1)
            closed_b += range(j + 1, j + n + 1)
            i, j = i + n, j + n
            continue
        while x != y:
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        i, j = i + 1, j + 1
        closed_a.append(i)
        closed_b.append(j)
    return closed_a, closed_b


class AlignedWords(NamedTuple):
    """Distinct words and what their tokens match; word k has links ``first_link[k]:first_link[k + 1]``."""

    figures: np.ndarray         # per word its tokens (twice), groups and links
    groups: list[str]           # per word ``a1,a2|b1;a3|b2``; empty where a tokenizer doesn't give it back
    links: np.ndarray           # pairs of ids
    first_link: np.ndarray


class WordAligner:
    """Aligns words, each starting with a space, of two vocabularies."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        import sentencepiece
        import tiktoken

        self.one = tiktoken.Encoding("bytes", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.two = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.pieces = piece_tokens(self.two)
        self.space = self.two.piece_to_id("▁")
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError("the model has pieces that go on after a space")
        self.size_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.size_a[[*ranks.values()]] = [*map(len, ranks)]
        self.size_b = np.array([*map(len, self.pieces)])
        self.text = [*map(str, range(max(len(self.size_a), len(self.size_b))))]
        self.opening = [f"{i}|" for i in self.text]

    def _string(self, words: list[str]) -> AlignedWords:
        """Align words that can stand behind each other."""
        line = "".join(words)
        # The model adds the first space, but not to nothing: what a text's last single space leaves.
        b = self.two.encode(line[1:]) if line != " " else [self.space]
        if b"".join(map(self.pieces.__getitem__, b)) != line.encode():
            if len(words) == 1:
                return AlignedWords(np.zeros((1, 4), np.int64), [""], np.zeros(0, np.int64), np.zeros(2, np.int64))
            half = len(words) // 2
            return joined([self._string(words[:half]), self._string(words[half:])])
        a = self.one.encode_ordinary(line)
        ends_a = np.cumsum(self.size_a[a])
        closed = np.array(align(ends_a.tolist(), np.cumsum(self.size_b[b]).tolist()))
        opened = np.concatenate([np.zeros((2, 1), np.int64), closed[:, :-1]], axis=1)
        text = self.text.__getitem__
        ids_a, ids_b = np.array(a), np.array(b)
        groups = [*map(add, map(self.opening.__getitem__, ids_a[opened[0]].tolist()), map(text, ids_b[opened[1]].tolist()))]
        irregular = np.flatnonzero((closed - opened).sum(axis=0) > 2)       # the others match one to one
        for k, lo, low, hi, high in zip(irregular.tolist(), *opened[:, irregular].tolist(), *closed[:, irregular].tolist()):
            groups[k] = f"{','.join(map(text, a[lo:hi]))}|{','.join(map(text, b[low:high]))}"
        # Every end of a token closes a link, common ends close one.
        ends_b = np.cumsum(self.size_b[b])
        ends = np.union1d(ends_a, ends_b)
        links = ids_a[np.searchsorted(ends_a, ends)] * PAIR + ids_b[np.searchsorted(ends_b, ends)]
        after = np.cumsum([len(word.encode()) for word in words])
        counts = np.stack([np.searchsorted(e, after, side="right") for e in (ends_a, ends_b, ends_a[closed[0] - 1], ends)], axis=1)
        at = [0, *counts[:, 2].tolist()]
        return AlignedWords(np.diff(counts, axis=0, prepend=0), [";".join(groups[lo:hi]) for lo, hi in zip(at, at[1:])],
                            links, np.concatenate([[0], counts[:, 3]]))

    def words(self, words: list[str]) -> AlignedWords:
        """Align distinct words. One that ends in white space would run into the next, so it stands alone."""
        apart = [k for k, word in enumerate(words) if word[-1].isspace()]
        others = [word for word in words if not word[-1].isspace()]
        strings = [others[lo:lo + STRING_WORDS] for lo in range(0, len(others), STRING_WORDS)]
        found = joined([self._string([words[k]]) for k in apart] + [*map(self._string, strings)])
        place = np.empty(len(words), dtype=np.int64)        # back to the order asked for
        alone = np.zeros(len(words), dtype=bool)
        alone[apart] = True
        place[apart], place[~alone] = np.arange(len(apart)), np.arange(len(apart), len(words))
        return AlignedWords(found.figures[place], [found.groups[k] for k in place.tolist()],
                            found.links[ragged(found.first_link, place)],
                            np.concatenate([[0], np.cumsum(found.figures[place, 3])]))


def joined(parts: list[AlignedWords]) -> AlignedWords:
    """Several lists of words as one."""
    links = np.concatenate([p.links for p in parts])
    figures = np.concatenate([p.figures for p in parts])
    return AlignedWords(figures, [g for p in parts for g in p.groups], links, np.concatenate([[0], np.cumsum(figures[:, 3])]))


def ragged(first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions ``first[r]:first[r + 1]`` of all ``rows``, one after the other."""
    sizes = first[rows + 1] - first[rows]
    return np.arange(sizes.sum()) + np.repeat(first[rows] - np.cumsum(sizes) + sizes, sizes)


def _parts(sizes: list[int], limit: int):
    """Consecutive ranges whose sizes add up to about ``limit``."""
    start, total = 0, 0
    for k, size in enumerate(sizes):
        total += size
        if total >= limit:
            yield start, k + 1
            start, total = k + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


_ALIGNED = ("doc_id bigint, block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "links binary, pairs array<struct<first:int,second:int,links:bigint>>")


def _aligned(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes) -> DataFrame:
    """One row per text, and one per block with its distinct pairs in ``pairs``.

    ``links`` holds the place of each link's pair in that list.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pieces))     # two vocabulary files

    def encode(batches):
        aligner = WordAligner(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = batch.column("doc_id").cast(pa.int64())
            for low, high in _parts([*map(len, texts)], BLOCK_BYTES):
                block += 1
                number: dict[str, int] = {}
                spelled = [[number.setdefault(word, len(number)) for word in words_of(text)] if text else []
                           for text in texts[low:high]]
                found = aligner.words([f" {word}" for word in number]) if number else None
                pairs, place = np.unique(found.links if number else np.zeros(0, np.int64), return_inverse=True)
                place, times = place.astype(np.int32), np.zeros(len(pairs), np.int64)
                figures, digests, links = np.zeros((high - low, 4), np.int64), [], []
                for row, words in enumerate(spelled):
                    groups = [*map(found.groups.__getitem__, words)] if words else [""]
                    if "" in groups:        # no text, or a word that a tokenizer changes
                        digests.append("")
                        links.append(b"")
                        continue
                    digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest())
                    words = np.array(words)
                    figures[row] = found.figures[words].sum(axis=0)
                    linked = place[ragged(found.first_link, words)]
                    np.add.at(times, linked, 1)
                    links.append(linked.tobytes())
                n = high - low
                offsets = pa.array([None] * n + [0, len(pairs)], pa.int32())
                counted = pa.StructArray.from_arrays([pa.array((pairs // PAIR).astype(np.int32)), pa.array((pairs % PAIR).astype(np.int32)),
                                                      pa.array(times)], ["first", "second", "links"])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([ids.slice(low, n), pa.nulls(1, pa.int64())]), pa.array([block] * (n + 1), pa.int64()),
                     *(pa.array([*c, None], pa.int64()) for c in figures.T.tolist()), pa.array([*digests, None], pa.string()),
                     pa.array([*links, None], pa.binary()), pa.ListArray.from_arrays(offsets, counted)],
                    ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs"])

    return docs.select("doc_id", "text").mapInArrow(encode, _ALIGNED)


def _weighed(batches):
    """Sum up the counts of every text's links; a block's counts come before its texts."""
    block, counts, best = None, [], []
    for batch in batches:
        place, owner = np.asarray(batch.column("place")), np.asarray(batch.column("block"))
        is_text = place < 0
        links, sizes = batch.column("links"), np.asarray(batch.column("count"))
        tops = np.asarray(batch.column("best"))
        out = []
        edges = [0, *(np.flatnonzero((owner[1:] != owner[:-1]) | (is_text[1:] != is_text[:-1])) + 1).tolist(), len(owner)]
        for lo, hi in zip(edges, edges[1:]):
            if lo == hi:
                continue
            if owner[lo] != block:
                block, counts, best = owner[lo], [], []
            if not is_text[lo]:
                counts.append(sizes[lo:hi])
                best.append(tops[lo:hi])
                continue
            if len(counts) > 1:
                counts, best = [np.concatenate(counts)], [np.concatenate(best)]
            for row in range(lo, hi):
                places = np.frombuffer(links[row].as_py(), dtype=np.int32)
                out.append((row, int(best[0][places].sum()), int(counts[0][places].sum())) if len(places) else (row, 0, 0))
        rows, n_best, total = zip(*out) if out else ((), (), ())
        kept = batch.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                                         [*kept.schema.names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, ranks: dict[bytes, int], pieces: bytes) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts: figures per text, and links per pair of ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``ranks`` are the merge ranks of a byte-level vocabulary, ``pieces`` is a
    sentence-piece model that puts a space before each text; the first one
    gets that space added. Strings of special tokens are plain text.

    The first result has one row per input row: ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is
    the most frequent one of its second id, ties included), ``count_sum`` (the
    sum over its links of how often their pair is linked in all texts) and
    ``groups_sha256`` (digest of the groups as ``a1,a2|b1;a3|b2``). The second
    result has ``first``, ``second``, ``count`` and ``best`` per pair: a
    translation table between the vocabularies.

    Null and empty texts, and texts that a tokenizer doesn't give back byte by
    byte, have no tokens: all figures are 0 and the digest is empty. Repeated
    rows count as often as they occur. Empty tables give empty results.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_root(spark)}/aligned-{run_id()}"
    _aligned(docs, ranks, pieces).write.parquet(path)
    aligned = spark.read.schema(_ALIGNED).parquet(path)
    asked = (aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
             .select("block", "place", "pair.*"))
    counts = asked.groupBy("first", "second").agg(F.sum("links").alias("count")).where("count > 0")
    # One row per id of a vocabulary, so small enough for every task.
    most = F.broadcast(counts.groupBy("second").agg(F.max("count").alias("most")))
    table = counts.join(most, "second").select("first", "second", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.drop("links").join(table, ["first", "second"], "left").select("block", "place", "count", "best")
    texts = aligned.where("links IS NOT NULL").drop("pairs").withColumn("place", F.lit(-1))
    # Within a block the counts, in their order, then the texts.
    rows = (answers.unionByName(texts, allowMissingColumns=True)
            .select("block", "place", "count", F.coalesce("best", F.lit(False)).alias("best"), "doc_id", "n_a", "n_b", "n_groups",
                    "n_links", "groups_sha256", "links")
            .withColumn("count", F.coalesce("count", F.lit(0)))
            .repartition("block").sortWithinPartitions("block", F.col("place") < 0, "place"))
    figures = rows.mapInArrow(_weighed, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                        "groups_sha256 string, n_best bigint, count_sum bigint")
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), table


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Align the byte-level and the sentence-piece tokenizer over all ``documents``.

    ``folder`` holds their files and defaults to the one that ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        pieces = model.read()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokens(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), pieces)[0]
