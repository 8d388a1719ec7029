"""Find near-duplicate embeddings and keep one of each group.

Vectors are compared only with vectors of their own label, in two steps.

The search looks for pairs that may be close enough. It moves only codes, one
byte per number, with a bound on what rounding changed. Each label is dealt
into a few large blocks, and a task holds one block while the codes of others
stream by. Spherical k-means divides the block into cells. A vector within the
link angle of a member can't be further from the cell's centre than the member
is, plus that angle, so it meets only cells for which this holds. The bounds
allow for rounding: no link is lost.

The comparison then takes the vectors themselves, but only those that the
search found company for, and computes their cosines in double precision
among the vectors they are connected with.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.groups import in_blocks, key_groups
from cartwheel.llm.links import Forest, components, saved

ship_with_tasks(__name__)

SAMPLE_ROWS = 20_000        # vectors of a block that k-means is fitted on
ROWS_PER_CELL = 250
MOST_CELLS = 2_048
BLOCK_ROWS = 1 << 20        # codes that one task holds
SHARED_ROWS = 1 << 18       # a label with more vectors is worth several tasks
VISITORS = 16_384           # codes that search a block at once, at most
LEADING = 15                # numbers compared first
MARKS = 1 << 27             # bits that tell which vectors have company
FAMILY_ROWS = 1 << 15       # vectors of a family that one task compares with as many others
CHUNK = 512


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 6, seed: int = 7) -> np.ndarray:
    """Unit centroids after ``rounds`` of assignment by cosine and averaging."""
    pick = np.random.default_rng(seed).permutation(len(units))[:cells]
    centroids = units[pick]
    for _ in range(rounds if cells > 1 else 1):
        nearest = (units @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-6, sums / np.maximum(norms, 1e-6), centroids)
    return centroids


def _units(column: pa.Array):
    """Row numbers and unit vectors of a list column, by width; rows that can't be compared are left out."""
    widths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).copy()
    holes = pc.list_parent_indices(column).filter(pc.is_null(pc.list_flatten(column)))
    widths[holes.to_numpy(zero_copy_only=False)] = 0
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
        largest = np.abs(values).max(axis=1)
        fine = np.isfinite(largest) & (largest > 0)
        values = values[fine] / largest[fine, None]
        yield rows[fine], values / np.sqrt((values * values).sum(axis=1, keepdims=True)) + 0.0


def _codes(units: np.ndarray) -> np.ndarray:
    """One signed byte per number, then four that hold how far the code's direction is from the vector."""
    steps = np.rint(units * (127 / np.abs(units).max(axis=1, keepdims=True)))
    away = np.linalg.norm(steps / np.linalg.norm(steps, axis=1, keepdims=True) - units, axis=1)
    return np.hstack([steps.astype(np.int8).view(np.uint8), (away + 1e-6).astype(np.float32)[:, None].view(np.uint8)])


def _described(vectors: DataFrame, extra: str = "", marks=None) -> DataFrame:
    """``vec_id`` and ``digest`` of every row, equal for equal directions of one label, null where nothing can be compared.

    ``extra`` may name ``code``, or ``embedding`` for only those rows whose
    digest is among ``marks``. Both come with ``part``, a number for the label
    and width.
    """

    def describe(batches):
        for batch in batches:
            ids, labels, column = batch.column("vec_id"), batch.column("label").to_pylist(), batch.column("embedding")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            digests, parts, codes = [None] * len(labels), [None] * len(labels), [None] * len(labels)
            for rows, units in _units(column):
                packed = _codes(units) if extra == "code" else None
                heads = {label: f"{units.shape[1]} {label}".encode() for label in set(labels)}
                numbers = {label: int.from_bytes(blake2b(head, digest_size=8).digest(), "little", signed=True)
                           for label, head in heads.items()}
                for i, row in enumerate(rows.tolist()):
                    label = labels[row]
                    if label is not None and known[row]:
                        digests[row] = blake2b(units[i].tobytes() + heads[label], digest_size=16).digest()
                        parts[row] = numbers[label]
                        codes[row] = packed[i].tobytes() if extra == "code" else None
            columns = {"vec_id": ids, "digest": pa.array(digests, pa.binary())}
            if extra:
                columns |= {"part": pa.array(parts, pa.int64()), extra: pa.array(codes, pa.binary()) if extra == "code" else column}
            out = pa.RecordBatch.from_pydict(columns)
            if marks is not None:
                bits = np.array([-1 if d is None else _mark(d) for d in digests], dtype=np.int64)
                out = out.filter(pa.array((bits >= 0) & (marks.value[bits >> 3] >> (bits & 7) & 1 > 0)))
            yield out

    kind = {"": "", "code": ", part bigint, code binary",
            "embedding": f", part bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}"}[extra]
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), "embedding")
            .mapInArrow(describe, "vec_id bigint, digest binary" + kind))


def _mark(digest: bytes) -> int:
    return int.from_bytes(digest[:4], "big") % MARKS


def _directions(codes: np.ndarray) -> np.ndarray:
    steps = codes[:, :-4].view(np.int8).astype(np.float32)
    return steps / np.linalg.norm(steps, axis=1, keepdims=True)


def _away(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(codes[:, -4:]).view(np.float32)[:, 0]


def _leading(units: np.ndarray) -> np.ndarray:
    """The first numbers and the length of the rest: no two vectors are further apart in this form."""
    return np.hstack([units[:, :LEADING], np.linalg.norm(units[:, LEADING:], axis=1, keepdims=True)])


def _places(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of what is true; much faster for few of them than numpy's own in two dimensions."""
    return np.divmod(np.flatnonzero(table), table.shape[1])


def _one_each(nodes: np.ndarray) -> np.ndarray:
    """A position of every value in ``nodes``."""
    last = np.full(int(nodes.max() - nodes.min()) + 1, -1)
    last[nodes - nodes.min()] = np.arange(len(nodes))
    return last[last >= 0]


def _roots(forest: Forest, nodes: np.ndarray) -> np.ndarray:
    root = np.zeros(int(nodes.max() - nodes.min()) + 1, dtype=np.int64)
    for node in nodes[_one_each(nodes)].tolist():
        root[node - nodes.min()] = forest.find(node)
    return root[nodes - nodes.min()]


class Block:
    """Codes of one label in cells, to be searched by others."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, least_cosine: float):
        n = len(ids)
        self.angle = np.arccos(min(1.0, least_cosine))
        sample = np.random.default_rng(5).permutation(n)[:SAMPLE_ROWS]
        self.centres = spherical_kmeans(_directions(codes[sample]), max(1, min(MOST_CELLS, n // ROWS_PER_CELL, len(sample))))
        cell, near = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.float32)
        for lo in range(0, n, VISITORS):
            cosines = _directions(codes[lo:lo + VISITORS]) @ self.centres.T
            cell[lo:lo + VISITORS], near[lo:lo + VISITORS] = cosines.argmax(axis=1), cosines.max(axis=1)
        near -= _away(codes) + np.float32(1e-5)
        order = np.lexsort((-near, cell))
        self.ids, self.codes, self.cell, near = ids[order], codes[order], cell[order], near[order]
        self.leading = np.concatenate([_leading(_directions(self.codes[lo:lo + VISITORS])) for lo in range(0, n, VISITORS)])
        self.away = float(_away(codes).max())
        self.shells = []        # rows of a cell about as far from its centre, and the least cosine of who may be close to them
        edges = [0, *(np.flatnonzero(np.diff(self.cell)) + 1).tolist(), n]
        for first, end in zip(edges, edges[1:]):
            step = max(64, -(-(end - first) // 4))
            for lo in range(first, end, step):
                hi = min(end, lo + step)
                widest = np.arccos(np.clip(near[hi - 1], -1, 1)) + self.angle
                self.shells.append((int(self.cell[lo]), lo, hi, float(np.cos(min(widest, np.pi))) - 1e-5))
        self.forest = Forest(n + VISITORS)

    def links(self, ids: np.ndarray, codes: np.ndarray, start: int | None = None) -> list[tuple[int, int]]:
        """Pairs of ids that connect everything possibly close; ``start`` is the place of the block's own rows."""
        n, found = len(self.ids), []
        first = n if start is None else start
        if start is None:
            self.forest.parent[n:] = range(n, n + VISITORS)
        units, away = _directions(codes), _away(codes)
        leading, near = _leading(units), self.centres @ units.T
        near += away
        reach = 2 * np.sin(self.angle / 2) + self.away + float(away.max())
        least = np.float32(1 - reach * reach / 2 - 1e-5)
        for cell, lo, hi, limit in self.shells:
            ends = len(ids) if start is None else int(np.searchsorted(self.cell[start:start + len(ids)], cell, "right"))
            rows = np.flatnonzero(near[cell, :ends] >= limit)
            if not len(rows):
                continue
            a, b = _places(self.leading[lo:hi] @ leading[rows].T >= least)
            if len(a) * 16 > (hi - lo) * len(rows):
                a, b = _places(_directions(self.codes[lo:hi]) @ units[rows].T >= least)
            elif len(a):
                close = np.einsum("ij,ij->i", _directions(self.codes[lo + a]), units[rows[b]]) >= least
                a, b = a[close], b[close]
            a, b = a + lo, rows[b] + first
            while len(a):
                apart = _roots(self.forest, a) != _roots(self.forest, b)
                a, b = a[apart], b[apart]
                if len(a):
                    picks = np.concatenate([_one_each(a), _one_each(b)])
                    found += [(int(self.ids[x]), int(ids[y - first])) for x, y in zip(a[picks].tolist(), b[picks].tolist())
                              if self.forest.join(x, y)]
        return found


def _company(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all vectors of one part that may be close enough."""
    keys = ["part", "block", "visits"]

    def search(batches):
        place, block, held, rows = None, None, [], 0

        def settle(visits):
            """Turn held rows into the block, or let them visit it."""
            nonlocal block, held, rows
            ids, codes = np.concatenate([i for i, _ in held]), np.concatenate([c for _, c in held])
            held, rows, found = [], 0, []
            if not visits:
                block = Block(ids, codes, least_cosine)
                ids, codes = block.ids, block.codes
            if block is not None:
                step = -(-len(ids) // -(-len(ids) // VISITORS))
                for lo in range(0, len(ids), step):
                    found += block.links(ids[lo:lo + step], codes[lo:lo + step], None if visits else lo)
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()),
                                               "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            values = np.stack([batch.column(key).cast(pa.int64()).to_numpy() for key in keys])
            edges = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                now = tuple(values[:, lo].tolist())
                if held and now != place:
                    yield settle(place[2])
                if place is None or now[:2] != place[:2]:
                    block = None
                place = now
                codes = np.frombuffer(b"".join(batch.column("code").slice(lo, hi - lo).to_pylist()), dtype=np.uint8)
                held.append((batch.column("vec_id").to_numpy()[lo:hi], codes.reshape(hi - lo, -1)))
                rows += hi - lo
                if place[2] and rows >= 8 * VISITORS:
                    yield settle(True)
        if held:
            yield settle(place[2])

    sizes = distinct.groupBy("part").agg(F.count(F.lit(1)).alias("members"))
    shared = F.least(F.lit(4), F.ceil(F.col("members") / SHARED_ROWS))
    sizes = sizes.select("part", F.greatest(F.ceil(F.col("members") / BLOCK_ROWS), shared).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("digest"), "blocks").cast("int")
    # Around the circle of blocks each one visits the half that follows; opposite blocks meet once.
    steps = F.floor((F.col("blocks") - F.when(own * 2 >= F.col("blocks"), 1).otherwise(0)) / 2).cast("int")
    dealt = (distinct.join(sizes, "part").withColumn("step", F.explode(F.sequence(F.lit(0), steps)))
             .select("part", ((own + F.col("step")) % F.col("blocks")).alias("block"), (F.col("step") > 0).alias("visits"),
                     "vec_id", "code"))
    return saved(dealt.repartition("part", "block").sortWithinPartitions(*keys).mapInArrow(search, "a bigint, b bigint"))


def _compare(families: DataFrame, least_cosine: float) -> DataFrame:
    """Direct links per vector (``a``, ``links``) and links that connect groups (``a``, ``b``)."""
    keys = ["family", "part", "block", "other"]

    def walk(batches):
        for group in key_groups(batches, keys):
            new = np.ones(len(group["digest"]), dtype=bool)
            new[1:] = group["digest"][1:] != group["digest"][:-1]
            units = np.stack(group["embedding"][new]).astype(np.float64)
            units /= np.abs(units).max(axis=1, keepdims=True)
            units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
            ids, copies, side = group["first_id"][new], group["copies"][new].astype(np.int64), group["side"][new]
            across = group["block"][0] != group["other"][0]
            label, counts, found = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64), []
            for lo in range(0, len(ids), CHUNK):
                rows = slice(lo, lo + CHUNK)
                link = units[rows] @ units.T >= least_cosine
                if across:
                    link &= side[rows][:, None] != side[None, :]
                link[np.arange(link.shape[0]), np.arange(lo, lo + link.shape[0])] = False
                counts[rows] += link @ copies
                for x in np.flatnonzero(link.any(axis=1)).tolist():
                    for y in np.flatnonzero(link[x] & (label != label[lo + x])).tolist():
                        if label[y] != label[lo + x]:
                            label[label == label[y]] = label[lo + x]
                            found.append((int(ids[lo + x]), int(ids[y])))
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "a": pa.array([*ids[linked].tolist(), *(p for p, _ in found)], pa.int64()),
                "b": pa.array([None] * len(linked) + [q for _, q in found], pa.int64()),
                "links": pa.array([*counts[linked].tolist(), *[0] * len(found)], pa.int64())})

    rows = in_blocks(families, "digest", "members", FAMILY_ROWS)
    return saved(rows.select(*keys, "side", "first_id", "copies", "digest", "embedding").repartition(*keys)
                 .sortWithinPartitions(*keys, "digest").mapInArrow(walk, "a bigint, b bigint, links bigint"))


def _marks(digests: DataFrame) -> np.ndarray:
    """A bit for every digest, in a table of fixed size."""
    place = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("bigint") % MARKS
    table = np.zeros(MARKS // 8, dtype=np.uint8)
    # Spark numbers buckets from 1 for positions above 0, and bits from 0.
    for bucket, bits in (digests.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect()):
        table[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return table


def embedding_groups(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept``.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do rows without label or id; vectors of different length
    are never compared. Equal vectors are compared once and counted as often
    as they occur; repeated rows count as vectors of their own. An empty table
    gives an empty result.
    """
    distinct = saved(_described(vectors, "code").where("digest IS NOT NULL").groupBy("digest", "part")
                     .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.min("code").alias("code")))
    company = components(_company(distinct, least_cosine)).select(F.col("id").alias("first_id"), F.col("root").alias("family"))
    close = saved(distinct.select("digest", "part", F.col("vec_id").alias("first_id"), "copies").join(company, "first_id"))
    sizes = close.groupBy("family", "part").agg(F.count(F.lit(1)).alias("members"))
    marks = vectors.sparkSession.sparkContext.broadcast(_marks(close))
    compared = _compare(_described(vectors, "embedding", marks).drop("part", "vec_id").join(close, "digest")
                        .join(sizes, ["family", "part"]), least_cosine)
    marks.unpersist()
    repeated = distinct.where("copies > 1").select("digest", F.col("vec_id").alias("first_id"), "copies")
    rows = saved(_described(vectors).join(repeated, "digest", "left").select(
        "vec_id", F.when(F.col("digest").isNotNull(), F.coalesce("first_id", "vec_id")).alias("first_id"),
        F.coalesce("copies", F.lit(1)).alias("copies")))
    links = compared.where("b IS NOT NULL").select("a", "b")
    roots = components(links.union(rows.where("vec_id <> first_id").select("vec_id", "first_id")))
    counts = compared.where("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("near"))
    component = F.coalesce("root", "vec_id")
    return (rows.join(counts, "first_id", "left").join(roots.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all ``embeddings``: same label, cosine 0.98 or more."""
    return embedding_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
