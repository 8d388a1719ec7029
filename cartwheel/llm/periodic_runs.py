"""Find stretches of text that repeat themselves with a fixed period.

A run is a stretch of words in which every word equals the one ``period``
words before it, at least three periods long and at least ``LEAST_WORDS``
long. Generated text that got stuck, filled tables and pasted blocks look
like this; a text collection keeps the first period and drops the rest.

Every word of a run occurs at least three times in it. So a word that is
rarer than that within its segment belongs to no run there and splits the
segment; shorter segments make further words rare, and the splitting goes on
until nothing changes. Ordinary prose falls apart in a few rounds. What
survives is scanned lag by lag: a run of three periods holds two neighbouring
blocks of one period each that start at a multiple of the lag, so one
comparison of block hashes per lag and multiple finds every run, and only
these are measured word by word.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.words import mix, split_words, text_slices

ship_with_tasks(__name__)

LEAST_WORDS = 24
LEAST_PERIODS = 3
_FACTOR = 0x9E3779B97F4A7C15 | 5


def stable_segments(words: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Segments ``(first, end)`` in which every word is frequent enough for a run.

    ``words`` are the hashed words of many texts in order, ``owner`` tells the
    texts apart. All segments of a round are split together.
    """
    places, segment = np.arange(len(words)), owner
    while len(places):
        order = np.lexsort((words[places], segment))
        sorted_words, sorted_segments = words[places][order], segment[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (sorted_words[1:] != sorted_words[:-1]) | (sorted_segments[1:] != sorted_segments[:-1])
        group = np.cumsum(new) - 1
        frequent = np.zeros(len(order), dtype=bool)
        frequent[order] = np.bincount(group)[group] >= LEAST_PERIODS
        kept, owners = places[frequent], segment[frequent]
        if not len(kept):
            return []
        edge = np.ones(len(kept), dtype=bool)
        edge[1:] = (kept[1:] != kept[:-1] + 1) | (owners[1:] != owners[:-1])
        label = np.cumsum(edge) - 1
        long_enough = np.bincount(label)[label] >= LEAST_WORDS
        if frequent.all() and long_enough.all():
            first = np.flatnonzero(edge)
            return [(int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(first, [*first[1:], len(kept)])]
        places, segment = kept[long_enough], label[long_enough]
    return []


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (backwards for ``step`` -1) equal the one ``lag`` later."""
    limit, size, done = (len(words) - lag - at if step > 0 else at + 1), 64, 0
    while done < limit:
        size = min(size, limit - done)
        low = at + done if step > 0 else at - done - size + 1
        same = words[low:low + size] == words[low + lag:low + lag + size]
        if not same.all():
            return done + int(np.argmin(same if step > 0 else same[::-1]))
        done, size = done + size, 2 * size
    return done


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of one segment, by start and period."""
    n = len(words)
    powers = np.full(n + 1, _FACTOR, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(words) * powers[:n], out=sums[1:])
    runs: dict[tuple[int, int], int] = {}
    for lag in range(1, n // LEAST_PERIODS + 1):
        # Sums over the blocks between multiples of the lag; equal blocks differ by the power of the lag.
        cuts = sums[::lag]
        blocks = cuts[1:] - cuts[:-1]
        starts = np.flatnonzero(blocks[1:] == blocks[:-1] * powers[lag]) * lag
        k = 0
        while k < len(starts):
            at = int(starts[k])
            end = at + lag + _matching(words, at, lag, 1)
            start = at - (_matching(words, at - 1, lag, -1) if at else 0)
            # A stretch with a shorter period was found at that lag, with the same ends.
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                runs.setdefault((start, end), lag)
            k = max(k + 1, int(np.searchsorted(starts, end - lag)))
    return sorted((start, end - start, lag) for (start, end), lag in runs.items())


def repeated_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Flag per word: does a run hold it after its first period?"""
    steps = np.zeros(n + 1, dtype=np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return np.cumsum(steps)[:n] > 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and keep only their first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start, then period) and ``text``, the kept words
    joined by single spaces. Runs may overlap; a word is dropped when any run
    holds it after its first period. A run is as long as its period allows
    and has no shorter period.

    Null, empty and short texts have no runs; a null text becomes an empty
    one. Each row is judged on its own, so repeated rows and rows without an
    id are fine. Nothing is shuffled. An empty table gives an empty result.
    """

    def search(batches):
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            texts: list[bytes] = []
            for part in text_slices(batch.column("text"), 1 << 20):
                words = split_words(part)
                counts = np.diff(words.first)
                owner = np.repeat(np.arange(part.rows), counts)
                for first, end in stable_segments(words.hashes, owner):
                    row = int(owner[first])
                    found[part.first + row] += [(start + first - int(words.first[row]), length, period)
                                                for start, length, period in scan_lags(words.hashes[first:end])]
                for row in range(part.rows):
                    kept = part.data[part.bounds[row]:part.bounds[row + 1]].tobytes().split()
                    runs = found[part.first + row]
                    if runs:
                        kept = compress(kept, (~repeated_words(len(kept), runs)).tolist())
                    texts.append(b" ".join(kept))
            flat = np.array([run for runs in found for run in runs], dtype=np.int64).reshape(-1, 3)
            offsets = np.concatenate([[0], np.cumsum([len(runs) for runs in found])]).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), runs),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length / period; of equal ones
    the first, then the one with the shortest period. ``exponent_milli`` is
    that ratio in thousandths, rounded down.
    """
    # length / period is compared exactly: a / b > c / d as a * d > c * b.
    better = lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    found = collapse_runs(docs).withColumn("best", F.aggregate(
        "runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), better))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
