"""Tell codes that occur once from those that may occur again, in a fixed-size bitmap.

Jobs that look for shared passages or shingles list many 64-bit codes per
document, and most of them occur nowhere else. Counting codes to two first
needs four bytes each; the bitmap that comes back lets every task drop nearly
all single ones instead of shuffling them with what belongs to them. Codes
that share a bit are kept without need: that costs time, never a match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.words import mix

ship_with_tasks(__name__)

SECTIONS = 256              # the codes are counted in as many parts
TASKS = 64
SLOTS = (1 << 32) // SECTIONS
BITS = (1 << 26) // SECTIONS


def repeated_codes(rows: DataFrame, codes_of: Callable[[pa.RecordBatch], np.ndarray], single: bool = False) -> np.ndarray:
    """The bitmap (8 MB) for all codes of ``rows``, for :func:`may_repeat`.

    ``codes_of`` gives the evenly spread 64-bit codes of a batch, each at most
    once per row. With ``single`` codes that occur once are in the bitmap too.
    """

    def deal(batches):
        for batch in batches:
            codes = np.sort((codes_of(batch) >> np.uint64(32)).astype(np.uint32))
            if len(codes) > 2:      # two of each are enough
                codes = np.concatenate([codes[:2], codes[2:][codes[2:] != codes[:-2]]])
            ends = np.searchsorted(codes, np.arange(1, SECTIONS + 1, dtype=np.uint64) * np.uint64(SLOTS)).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(range(SECTIONS), pa.int32()), pa.array(
                [codes[lo:hi].tobytes() for lo, hi in zip([0, *ends], ends)], pa.binary())], ["section", "codes"])

    def count(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for section, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = np.frombuffer(raw.as_py(), dtype=np.uint32) & np.uint32(SLOTS - 1)
                if section not in once:
                    once[section], twice[section] = np.zeros(SLOTS // 8, np.uint8), np.zeros(BITS, bool)
                bit = np.left_shift(1, codes & 7).astype(np.uint8)
                again = (once[section][codes >> 3] & bit) > 0
                again[1:] |= codes[1:] == codes[:-1]
                again |= single
                np.bitwise_or.at(once[section], codes >> 3, bit)
                twice[section][codes[again] & np.uint32(BITS - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array(
            [np.packbits(bits).tobytes() for bits in twice.values()], pa.binary())], ["section", "codes"])

    schema = "section int, codes binary"
    found = rows.mapInArrow(deal, schema).repartition(TASKS, "section").mapInArrow(count, schema)
    bitmap = np.zeros((SECTIONS, BITS // 8), dtype=np.uint8)
    for row in found.collect():
        bitmap[row["section"]] = np.frombuffer(row["codes"], dtype=np.uint8)
    return bitmap.reshape(-1)


def id_codes(batch: pa.RecordBatch) -> np.ndarray:
    """Evenly spread codes of the ``doc_id`` of each row; null counts as 0."""
    return mix(pc.fill_null(batch.column("doc_id").cast(pa.int64()), 0).to_numpy().view(np.uint64))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` whose ``doc_id`` may be among ``ids`` (one column), and the rest, which surely isn't.

    A join with the ids then moves only the first part.
    """
    bitmap = repeated_codes(ids.toDF("doc_id").where("doc_id IS NOT NULL"), id_codes, single=True)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def part(wanted: bool) -> DataFrame:
        def keep(batches):
            for batch in batches:
                yield batch.filter(pa.array(may_repeat(shared.value, id_codes(batch)) == wanted))
        return docs.mapInArrow(keep, docs.schema)

    return part(True), part(False)


def may_repeat(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Flag per code: may another row have it too? False is certain."""
    high = (codes >> np.uint64(32)).astype(np.int64)
    bit = high // SLOTS * BITS + high % BITS
    return (bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0
