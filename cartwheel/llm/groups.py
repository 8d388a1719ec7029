"""Stream the groups of sorted Arrow batches, one group in memory at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks

ship_with_tasks(__name__)

BLOCK_ROWS = 4096


def key_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Groups of consecutive rows with equal (non-null) ``keys``, as numpy columns."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        cols = {name: batch.column(i).to_numpy(zero_copy_only=False) for i, name in enumerate(batch.schema.names)}
        if held is not None:
            cols = {name: np.concatenate([held[name], col]) for name, col in cols.items()}
        n = len(cols[keys[0]])
        new = np.zeros(n, dtype=bool)
        for key in keys:
            new[1:] |= cols[key][1:] != cols[key][:-1]
        edges = [0, *np.flatnonzero(new).tolist()]
        for lo, hi in zip(edges, edges[1:]):
            yield {name: col[lo:hi] for name, col in cols.items()}
        held = {name: col[edges[-1]:] for name, col in cols.items()}
    if held is not None:
        yield held


def batch_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Like :func:`key_groups`, as Arrow batches: long texts never become Python objects."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = np.stack([batch.column(key).to_numpy() for key in keys])
        edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            key = tuple(values[:, lo])
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held = []
            held.append(batch.slice(lo, hi - lo))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def in_blocks(df: DataFrame, id_col: str, size: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Spread groups of more than ``block_rows`` rows over pairs of blocks.

    ``size`` holds the row count of each row's group. A group is cut into
    blocks by a hash of ``id_col`` and every row goes to each pair of blocks
    that includes its own, so any two rows still meet in some pair. Adds
    ``block`` and ``other`` (the pair) and ``side``: 0, or 1 for rows of the
    second block. In a pair of two blocks only rows of different sides are new.
    """
    blocks = F.ceil(F.col(size) / F.lit(block_rows))
    own = F.pmod(F.xxhash64(id_col), blocks)
    return (df.withColumn("_own", own).withColumn("_all", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .withColumn("block", F.least("_own", "_all")).withColumn("other", F.greatest("_own", "_all"))
            .withColumn("side", (F.col("_own") > F.col("block")).cast("int")).drop("_own", "_all"))
