"""Exact search for the vectors with the highest inner products.

Pivots from a bounded sample divide the data into cells, each vector in the
cell of its nearest pivot. A summary of every cell - its radius, its longest
vector and a few members nearest to the pivot - is small enough for all
tasks and bounds what a query can find:

* the members kept are real rows, so their scores show how good the k-th
  best result is at least;
* no member of a cell scores higher than pivot * query + radius * |query|, or
  than |query| times the longest member.

A query is copied only to cells whose upper bound reaches its lower one, ties
included. There it meets the cell's vectors block by block in a matrix
product, and the best of all blocks are merged. Pruning saves work where the
data forms clusters; without any the search is a plain blocked comparison,
and the results are the same.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.links import saved
from cartwheel.llm.samples import about

ship_with_tasks(__name__)

PIVOT_SAMPLE = 20_000       # vectors that pivots are fitted on, about
VECTORS_PER_CELL = 20_000
MOST_CELLS = 256            # bounds the summary that every task gets
BLOCK_ROWS = 20_000         # vectors of a cell that one task holds
QUERIES_AT_ONCE = 256
NOT_FOUND = -2 ** 63


def fit_pivots(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """``cells`` centres of the vectors (k-means)."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds if cells > 1 else 1):
        nearest = ((centres ** 2).sum(axis=1) / 2 - vectors @ centres.T).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact as long as they fit 64 bits."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 2 ** 53:       # then doubles hold every partial sum exactly, and multiply much faster
        return (one.astype(np.float64) @ two.astype(np.float64).T).astype(np.int64)
    return one @ two.T


def _matrix(column) -> np.ndarray:
    """Equally long packed vectors as rows."""
    return np.frombuffer(b"".join(column), dtype=np.int64).reshape(len(column), -1)


def _usable(rows: DataFrame) -> DataFrame:
    return rows.select("id", "vector").where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))


def _packed(rows: DataFrame) -> DataFrame:
    """``id`` and the vector's numbers as bytes."""

    def pack(batches):
        for batch in batches:
            column = batch.column("vector")
            raw = column.flatten().to_numpy().astype(np.int64).tobytes()
            ends = [0, *accumulate(pc.list_value_length(column).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([raw[8 * lo:8 * hi] for lo, hi in zip(ends, ends[1:])], pa.binary())], ["id", "vector"])

    return rows.mapInArrow(pack, "id bigint, vector binary")


def _in_cells(data: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Each vector with its cell, distance from the pivot and length; other widths get a cell each.

    Of equal vectors in a batch only rows of the k + 1 smallest ids are kept:
    ties go to smaller ids, so no others can be among anybody's k best.
    """
    width, half = pivots.shape[1], (pivots ** 2).sum(axis=1) / 2

    def place(batches):
        for batch in batches:
            order = np.argsort(batch.column("id").to_numpy(), kind="stable")
            own, vectors = batch.column("id").to_pylist(), batch.column("vector").to_pylist()
            seen: dict[bytes, set[int]] = {}
            rows = []
            for row in order.tolist():
                ids = seen.setdefault(vectors[row], set())
                if len(ids) <= k or own[row] in ids:
                    ids.add(own[row])
                    rows.append(row)
            widths = np.array([len(vectors[row]) // 8 for row in rows], dtype=np.int64)
            cells, away, norm = -1 - widths, np.zeros(len(rows)), np.zeros(len(rows))
            fits = np.flatnonzero(widths == width)
            if len(fits):
                values = _matrix([vectors[rows[f]] for f in fits]).astype(np.float64)
                cells[fits] = (half - values @ pivots.T).argmin(axis=1)
                away[fits] = np.linalg.norm(values - pivots[cells[fits]], axis=1)
                norm[fits] = np.linalg.norm(values, axis=1)
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cells.astype(np.int32)), pa.array(away), pa.array(norm)],
                                             ["id", "vector", "cell", "away", "norm"])

    return saved(data.mapInArrow(place, "id bigint, vector binary, cell int, away double, norm double"))


class CellSummary(NamedTuple):
    """What a query needs to know about a cell to decide whether to visit it."""

    radius: float
    longest: float
    blocks: int
    members: list[tuple[int, bytes]]    # some rows nearest to the pivot


def _summaries(placed: DataFrame, k: int) -> dict[int, CellSummary]:
    """One summary per cell: a fixed number of cells, each with k + 1 rows."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    members: dict[int, list] = {}
    for r in placed.select("cell", "id", "vector", "away").withColumn("place", rank).where(F.col("place") <= k + 1).collect():
        members.setdefault(r["cell"], []).append((r["id"], bytes(r["vector"])))
    sizes = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.max("norm").alias("longest"), F.count(F.lit(1)).alias("n"))
    return {r["cell"]: CellSummary(r["radius"], r["longest"], -(-r["n"] // BLOCK_ROWS), members[r["cell"]]) for r in sizes.collect()}


def _visits(queries: DataFrame, pivots: np.ndarray, cells: dict[int, CellSummary], k: int) -> DataFrame:
    """Copy each query to the blocks of every cell that may hold one of its k best."""
    width = pivots.shape[1]
    numbers = np.array(sorted(c for c in cells if c >= 0), dtype=np.int64)
    radius, longest = np.array([cells[c].radius for c in numbers]), np.array([cells[c].longest for c in numbers])
    members = [member for c in numbers for member in cells[c].members]
    ids = np.array([i for i, _ in members], dtype=np.int64)
    known = _matrix([v for _, v in members]) if members else np.zeros((0, width), np.int64)
    blocks = {c: summary.blocks for c, summary in cells.items()}

    def visit(batches):
        for batch in batches:
            rows, visited = [], []
            vectors = batch.column("vector").to_pylist()
            fits = [r for r, v in enumerate(vectors) if len(v) == 8 * width and len(numbers)]
            if fits:
                values = _matrix([vectors[r] for r in fits])
                scores = products(values, known).astype(np.float64)
                scores[batch.column("id").to_numpy()[fits][:, None] == ids[None, :]] = -np.inf
                least = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(fits), -np.inf)
                norm = np.linalg.norm(values.astype(np.float64), axis=1)[:, None]
                most = np.minimum(values @ pivots[numbers].T + norm * radius, norm * longest)
                query, cell = np.nonzero(most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= least[:, None])
                for q, c in zip(query.tolist(), numbers[cell].tolist()):
                    rows += [fits[q]] * blocks[c]
                    visited += [(c, b) for b in range(blocks[c])]
            for row, vector in enumerate(vectors):
                cell = -1 - len(vector) // 8
                if len(vector) != 8 * width and cell in blocks:
                    rows += [row] * blocks[cell]
                    visited += [(cell, b) for b in range(blocks[cell])]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array([c for c, _ in visited], pa.int32()), pa.array([b for _, b in visited], pa.int32())],
                ["id", "vector", "cell", "block"])

    return queries.mapInArrow(visit, "id bigint, vector binary, cell int, block int")


def _best_in_blocks(rows: DataFrame, k: int) -> DataFrame:
    """The k best of each block for every query that visits it; a block's data comes before its queries."""

    def solve(batches):
        place, ids, data = None, [], []
        for batch in batches:
            cell, block = np.asarray(batch.column("cell")), np.asarray(batch.column("block"))
            asks, own = np.asarray(batch.column("asks").cast(pa.int8())), batch.column("id").to_numpy()
            vectors, found = batch.column("vector"), []
            changes = (cell[1:] != cell[:-1]) | (block[1:] != block[:-1]) | (asks[1:] != asks[:-1])
            edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(cell)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                if (cell[lo], block[lo]) != place:
                    place, ids, data = (cell[lo], block[lo]), [], []
                if not asks[lo]:
                    ids.append(own[lo:hi])
                    data.append(_matrix(vectors.slice(lo, hi - lo).to_pylist()))
                    continue
                if not ids:
                    continue
                if len(ids) > 1:
                    ids, data = [np.concatenate(ids)], [np.concatenate(data)]
                for low in range(lo, hi, QUERIES_AT_ONCE):
                    high = min(hi, low + QUERIES_AT_ONCE)
                    scores = products(_matrix(vectors.slice(low, high - low).to_pylist()), data[0])
                    scores[own[low:high, None] == ids[0][None, :]] = NOT_FOUND
                    for row, line in enumerate(scores, low):
                        near = np.arange(len(line))
                        if len(line) > k:       # all that tie with the k-th
                            near = np.flatnonzero(line >= np.partition(line, -k)[-k])
                        near = near[line[near] > NOT_FOUND]
                        near = near[np.lexsort((ids[0][near], -line[near]))[:k]]
                        found.append((np.full(len(near), own[row]), ids[0][near], line[near]))
            columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(solve, "query_id bigint, vec_id bigint, score bigint")


def top_k(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of ``data`` with the highest inner product for every query.

    Both have ``id`` (long) and ``vector`` (array of whole numbers); other
    columns are ignored. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by smaller ``vec_id``. A query with fewer
    than ``k`` candidates gets all of them.

    A row never finds rows of its own id. Rows without an id, and vectors that
    are null or hold null, take no part; vectors meet only others of their
    width. Data rows that repeat count as often as they occur; of queries that
    repeat an id one is answered. Empty tables give an empty result.
    """
    data = _usable(data)
    sample = [bytes(r["vector"]) for r in _packed(about(data, PIVOT_SAMPLE, "id")).select("vector").collect()]
    widths = Counter(map(len, sample))
    sample = [v for v in sample if len(v) == widths.most_common(1)[0][0]]
    cells = max(1, min(MOST_CELLS, data.count() // VECTORS_PER_CELL, len(sample)))
    pivots = fit_pivots(_matrix(sample).astype(np.float64), cells) if sample else np.zeros((1, 1))
    placed = _in_cells(_packed(data), pivots, k)
    summaries = _summaries(placed, k)
    blocks = data.sparkSession.createDataFrame([(c, s.blocks) for c, s in summaries.items()], "cell int, blocks int")
    dealt = (placed.join(F.broadcast(blocks), "cell")
             .select("id", "vector", "cell", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), F.lit(False).alias("asks")))
    asking = _packed(_usable(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    rows = dealt.union(_visits(asking, pivots, summaries, k).withColumn("asks", F.lit(True)))
    found = _best_in_blocks(rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "asks"), k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches among all ``embeddings`` for every fiftieth of them, in steps of 1/256."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").cast("bigint").alias("id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite).select("id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(rows.where("id % 50 = 0"), rows, k=5)
