"""Count the tokens of whole texts under a public byte-pair vocabulary.

A text is first cut into pre-tokens (words with their leading space, numbers,
punctuation). Each task keeps the distinct pre-tokens it has met in a trie.
Every node holds the forward state of its prefix - how many tokens the prefix
has and which one ends it - so a prefix shared by many words is scored once.
The counts at the ends of words are stored, and documents are sums of them.

The forward step is exact for byte-pair merging: the encoding of a prefix ends
with the one token that merging would leave apart from the encoding before it.
Nothing is shuffled; the trie is emptied when it reaches a fixed size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.functions import ship_with_tasks

ship_with_tasks(__name__)

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_NODES = 1_000_000
LONGEST_STORED = 128    # longer pre-tokens are scored without leaving nodes


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a vocabulary file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenTrie:
    """Token counts of byte strings, sharing work between common prefixes.

    A node is found by its prefix and holds the prefix's forward state. Only
    nodes where a word ends or a token may begin are made.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.borders: dict[tuple[bytes, int], list[tuple[int, bytes]]] = {}
        self.clear()

    def clear(self) -> None:
        self.nodes: dict[bytes, tuple[int, bytes]] = {b"": (0, b"")}    # tokens so far, last token
        self.apart: dict[tuple[bytes, bytes], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two pieces that the last merge of a token joins."""
        cuts = list(range(len(token) + 1))
        while len(cuts) > 3:
            ranks = [self.ranks.get(token[a:b], 1 << 60) for a, b in zip(cuts, cuts[2:])]
            del cuts[ranks.index(min(ranks)) + 1]
        return token[:cuts[1]], token[cuts[1]:]

    def _border(self, token: bytes, side: int) -> list[tuple[int, bytes]]:
        """Pieces at the start (0) or end (1) of a token, from the whole token
        down to one byte, each with the rank of the merge that made it."""
        pieces = self.borders.get((token, side))
        if pieces is None:
            pieces = [(-1, token)] if len(token) == 1 else [
                (self.ranks[token], token), *self._border(self._halves(token)[side], side)]
            self.borders[token, side] = pieces
        return pieces

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Would merging the bytes of two tokens give these two tokens again?

        Merges run in the order of their ranks. Going back through those of
        both tokens shows which pieces ever touched; none of these may have
        merged with each other before the next merge of either took it away.
        """
        ends, starts, i, j, until = self._border(left, 1), self._border(right, 0), 0, 0, 1 << 60
        while True:
            (made_left, one), (made_right, two) = ends[i], starts[j]
            if self.ranks.get(one + two, until) < until:
                return False
            if made_left > made_right:
                i, until = i + 1, made_left
            elif made_right >= 0:       # of equal merges the leftmost runs first
                j, until = j + 1, made_right + 1
            else:
                return True

    def _forward(self, word: bytes, end: int, before: Callable[[int], tuple[int, bytes]]) -> tuple[int, bytes]:
        """State of ``word[:end]``; ``before`` gives those of shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end]
            if token in self.ranks:
                tokens, previous = before(start)
                if start:
                    pair = previous, token
                    fits = self.apart.get(pair)
                    if fits is None:
                        fits = self.apart[pair] = self._stay_apart(previous, token)
                    if not fits:
                        continue
                return tokens + 1, token
        raise ValueError("the vocabulary lacks a single byte")

    def _node(self, prefix: bytes) -> tuple[int, bytes]:
        state = self.nodes.get(prefix)
        if state is None:
            state = self.nodes[prefix] = self._forward(prefix, len(prefix), lambda start: self._node(prefix[:start]))
        return state

    def count(self, word: bytes) -> int:
        """Tokens of one pre-token."""
        if len(word) <= LONGEST_STORED:
            return self._node(word)[0]
        path = [(0, b"")]
        for end in range(1, len(word) + 1):
            path.append(self._forward(word, end, path.__getitem__))
        return path[-1][0]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens per document: ``doc_id``, ``n_pre_tokens`` and ``n_tokens``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. One row
    per input row; null and empty texts have no tokens. Strings that a
    tokenizer reserves for special tokens count as ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)   # bounded by the vocabulary

    def count(batches):
        import regex

        split, trie = regex.compile(PRE_TOKEN).findall, TokenTrie(shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                parts = split(text.as_py() or "")
                for word in sorted(set(parts).difference(known)):
                    known[word] = trie.count(word.encode("utf-8"))
                words.append(len(parts))
                tokens.append(sum(map(known.__getitem__, parts)))
                if len(trie.nodes) > MOST_NODES or len(known) > MOST_NODES:
                    trie.clear()
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(words, pa.int64()),
                                              pa.array(tokens, pa.int64())], ["doc_id", "n_pre_tokens", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_pre_tokens bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; ``vocabulary`` defaults to the
    50k byte-level file in the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(path))
