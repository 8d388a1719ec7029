"""Words of whole texts as numpy hashes, for jobs that run inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are hashed for a whole slice of documents at
once: every byte is weighted by a power of an odd number modulo 2^64, so one
running sum gives the hash of any stretch of text as a difference of two
entries. Memory is bounded by the slice (about 60 bytes per text byte), not
by the Arrow batch; a document longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.functions import ship_with_tasks

ship_with_tasks(__name__)

SLICE_BYTES = 1 << 17
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15 | 5
_powers: dict[str, np.ndarray] = {}


def separators() -> np.ndarray:
    """Flag per byte value: does it separate words?"""
    flags = np.zeros(256, dtype=bool)
    flags[[0x20, *range(0x09, 0x0E)]] = True
    return flags


def byte_values(lower: bool) -> np.ndarray:
    """A fixed random 64-bit number per byte value; A-Z equal a-z if ``lower``."""
    table = np.random.Generator(np.random.PCG64(20)).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2)
    table += np.uint64(1)
    if lower:
        table[65:91] = table[97:123]
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``size`` of each."""
    if "up" not in _powers or len(_powers["up"]) < size:
        n = max(size, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 2 ** 64)
        for name, value in (("up", _BASE), ("down", inverse)):
            steps = np.full(n, value, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Slice:
    """Some consecutive rows of a batch: their text bytes and where each text lies."""

    first: int            # row number in the batch
    data: np.ndarray      # uint8
    bounds: np.ndarray    # text i is data[bounds[i]:bounds[i + 1]]
    present: np.ndarray   # False where the text is null

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of one Arrow column, in slices of about ``limit`` bytes."""
    n = len(texts)
    if n == 0:
        return
    present = np.asarray(texts.is_valid())
    if texts.null_count:
        texts = pc.fill_null(texts, "")     # a null may still cover bytes
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield Slice(start, raw[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start], present[start:end])
        start = end


@dataclass
class Words:
    """Hashed words of a slice; document i owns words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(part: Slice, lower: bool = False) -> Words:
    """Find and hash every word of every text in the slice."""
    data = part.data
    size = len(data)
    solid = ~separators()[data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[part.bounds] = True
    before = np.ones(size, dtype=bool)
    before[1:] = ~solid[:-1]
    after = np.ones(size, dtype=bool)
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    up, down = _power_table(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(byte_values(lower)[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, part.bounds))


def flags(chars: bytes) -> np.ndarray:
    """Flag per byte value: is it one of ``chars``?"""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


def without_punctuation(part: Slice) -> tuple[Slice, np.ndarray]:
    """The slice without ASCII signs, and where each remaining byte came from."""
    keep = flags(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\n\x0b\x0c\r")
    keep[128:] = True
    keep = keep[part.data]
    origin = np.flatnonzero(keep)
    bounds = np.concatenate([[0], np.cumsum(keep)])[part.bounds]
    return Slice(part.first, part.data[origin], bounds, part.present), origin


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words (empty when there are fewer).

    Windows are hashed over the whole array; callers slice per document.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * factors[k]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values, each once (``np.unique`` costs more on short arrays)."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return values.view(np.int64)
