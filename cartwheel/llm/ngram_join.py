"""Join documents whose sets of word shingles are nearly equal.

The link rule is exact: two documents link when the Jaccard similarity of
their shingle sets reaches a threshold. Comparing all pairs is avoided in
three steps, none of which can lose a link:

1. Documents with equal sets form one class; its smallest id stands for it.
2. The range of shingle hashes is cut into more parts than two sets this
   similar can differ in, so some part is equal in both. Each class lists a
   code for just enough of its parts, and only documents that share a code
   meet. Unrelated texts may share a shingle, but hardly ever a whole part, so
   few meet in vain however many documents there are. Parts with rare shingles
   are listed first. Rarity comes from a fixed-size table of counts over all
   documents; it only orders the parts, so shared counters never cost links.
3. Where they meet, a *signature tree* is built: leaves hold documents,
   inner nodes the OR of their bitmaps and the range of their set sizes.
   Walking the tree against itself drops every pair of nodes whose largest
   possible overlap is too small. What survives is joined into families, and
   the families are walked once more with the full sets, which decides.

Within a group only links between parts not yet connected are looked for, so
a large family of near copies costs about one link per member, not all pairs.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.groups import batch_groups, in_blocks, key_groups
from cartwheel.llm.links import components, saved
from cartwheel.llm.repeats import id_codes, may_repeat, repeated_codes, split_by_ids
from cartwheel.llm.words import distinct, mix, signed, split_words, text_slices, window_hashes

ship_with_tasks(__name__)

COUNTERS = 1 << 18
COUNTER_BLOCK = 1 << 12
BITS = 1024
SIDE_SHINGLES = 1 << 18   # shingles of each side that are compared at once
LEAF = 128
ROW_SHINGLES = 512       # a block of rows is planned for sets of this size
LEAST_PARTED = 70        # at lower similarities (percent) equal parts would be too small to tell texts apart
PRINT = ["size", "low", "high"]     # tells sets of shingles apart


def document_sets(batch: pa.RecordBatch, shingle_words: int):
    """Yield (row, sorted distinct shingle hashes) for every text with words.

    Letters A-Z count as a-z. A text shorter than a shingle has one shingle:
    its whole sequence of words.
    """
    for part in text_slices(batch.column("text")):
        words = split_words(part, lower=True)
        windows = window_hashes(words.hashes, shingle_words)
        first = words.first.tolist()
        for i in range(part.rows):
            lo, hi = first[i], first[i + 1]
            if hi - lo >= shingle_words:
                yield part.first + i, distinct(windows[lo:hi - shingle_words + 1])
            elif hi > lo:
                yield part.first + i, window_hashes(words.hashes[lo:hi], hi - lo)


def set_print(shingles: np.ndarray) -> tuple[int, np.uint64, np.uint64]:
    """Size and 128-bit print of a set."""
    return len(shingles), mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)


def bitmaps(shingles: np.ndarray) -> bytes:
    """Two bitmaps of a set: ``BITS`` OR-ed bits, then the parity of shingles per bit.

    The first bounds an overlap for whole groups of sets. The second differs
    in at most one bit per shingle that two sets don't share, which also tells
    large sets apart, whose first bitmaps are full; it grows with the set.
    """
    width = max(BITS, 1 << (len(shingles) // 2).bit_length())
    parity = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    filled = parity.reshape(-1, BITS).any(axis=0)
    filled[(shingles & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(filled).tobytes() + np.packbits(parity.astype(bool)).tobytes()


def folded(parities: list[np.ndarray]) -> np.ndarray:
    """Parity bitmaps as one matrix, wide ones folded to the narrowest."""
    width = min(map(len, parities))
    return np.stack([p if len(p) == width else np.bitwise_xor.reduce(p.reshape(-1, width), axis=0) for p in parities])


def _shingle_counts(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many documents the shingles of each of ``COUNTERS`` buckets occur."""

    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, shingles in document_sets(batch, shingle_words):
                np.add.at(total, shingles >> np.uint64(46), 1)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(COUNTERS // COUNTER_BLOCK), pa.int32()),
            "counts": pa.array([c.tobytes() for c in total.reshape(-1, COUNTER_BLOCK)], pa.binary())})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    total = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
    for row in rows:
        total[row["part"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return total.reshape(-1)


def size_bands(percent: int) -> list[int]:
    """Smallest set size of each band; sets that may link are in the same band or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(100 * (100 * lows[-1] // percent) // percent + 1)
    return lows


def part_codes(shingles: np.ndarray, weights: np.ndarray, bands: list[int], percent: int) -> np.ndarray:
    """Codes of which two different sets share at least one if their similarity reaches ``percent``.

    ``weights`` tells how rare each shingle is. The larger set's band says into
    how many parts both are cut. If the sets differ in up to ``d`` shingles, all
    but ``d`` parts are equal, and the heaviest of these is among the ``d + 1``
    heaviest parts of both sets.
    """
    size = len(shingles)
    if percent < LEAST_PARTED:      # single shingles: of the rarest few, one is shared
        return shingles[np.lexsort((shingles, -weights))[:size - -(-percent * size // 100) + 1]]
    own, largest = bisect_right(bands, size) - 1, 100 * size // percent
    sums, heavy = np.zeros(size + 1, np.uint64), np.zeros(size + 1, np.int64)
    np.cumsum(shingles, out=sums[1:])
    np.cumsum(weights, out=heavy[1:])
    found = [np.zeros(0, np.uint64)]
    for band in (own, own + 1):
        top = bands[band + 1] - 1
        differ = (100 - percent) * (size + min(largest, top)) // (100 + percent)
        if largest < bands[band] or differ == 0:
            continue
        parts = 5 * ((100 - percent) * 2 * top // (100 + percent) + 1) // 4 + 1
        numbers = np.arange(1, parts + 1, dtype=np.uint64)
        ends = np.searchsorted(shingles, numbers[:-1] * np.uint64(2 ** 64 // parts))
        edges = np.concatenate([[0], ends, [size]])
        codes = mix(np.diff(sums[edges]) + mix(numbers + np.uint64(band << 40)))
        found.append(codes[np.lexsort((codes, -np.diff(heavy[edges])))[:differ + 1]])
    return np.concatenate(found)


def _prints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: id, set size and a 128-bit print of the set."""

    def prints(batches):
        for batch in batches:
            columns = np.zeros((3, batch.num_rows), dtype=np.uint64)
            for row, shingles in document_sets(batch, shingle_words):
                columns[:, row] = set_print(shingles)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array(signed(c)) for c in columns)],
                                             ["doc_id", *PRINT])

    return saved(docs.select("doc_id", "text").mapInArrow(prints, "doc_id bigint, size bigint, low bigint, high bigint"))


def _candidates(docs: DataFrame, first_ids: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Per class that may share a code with another: its id, set size, such codes and its bitmaps.

    The codes are computed twice, first to find those that repeat, because
    keeping them all would take about as much room as the texts.
    """
    counts = _shingle_counts(docs, shingle_words)
    weights = (16 * (1 + np.log2(counts.max() + 1) - np.log2(counts + 1))).astype(np.int64)
    bands = size_bands(min_percent)
    context = docs.sparkSession.sparkContext
    firsts = context.broadcast(repeated_codes(first_ids.toDF("doc_id"), id_codes, single=True))
    rarity = context.broadcast(weights)

    def coded(batch):
        """Yield (id, set, codes) of the documents that stand for a class; a few copies may slip in."""
        batch = batch.filter(pa.array(may_repeat(firsts.value, id_codes(batch))))
        ids = batch.column("doc_id").to_pylist()
        for row, shingles in document_sets(batch, shingle_words):
            yield ids[row], shingles, part_codes(shingles, rarity.value[shingles >> np.uint64(46)], bands, min_percent)

    def codes_of(batch):
        return np.concatenate([np.zeros(0, np.uint64), *(codes for _, _, codes in coded(batch))])

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    repeated = context.broadcast(repeated_codes(texts, codes_of))

    def list_repeated(batches):
        for batch in batches:
            ids, sizes, listed, bits = [], [], [], []
            for doc_id, shingles, codes in coded(batch):
                codes = codes[may_repeat(repeated.value, codes)]
                if len(codes):
                    ids.append(doc_id)
                    sizes.append(len(shingles))
                    listed.append(signed(codes))
                    bits.append(bitmaps(shingles))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(listed, pa.list_(pa.int64())), pa.array(bits, pa.binary())], ["doc_id", "size", "codes", "bits"])

    return saved(texts.mapInArrow(list_repeated, "doc_id bigint, size bigint, codes array<bigint>, bits binary"))


class SignatureTree:
    """Members ordered by set size; nodes hold OR-ed bitmaps and size ranges."""

    def __init__(self, sizes: np.ndarray, maps: list[np.ndarray]):
        first = np.stack([m[:BITS // 64] for m in maps])
        self.order = np.lexsort((first[:, 0], sizes))
        self.sizes, self.bits = sizes[self.order], first[self.order]
        self.parity = [maps[k][BITS // 64:] for k in self.order]
        self.counts = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        cuts = np.arange(0, len(sizes), LEAF)
        level = (np.bitwise_or.reduceat(self.bits, cuts), np.minimum.reduceat(self.sizes, cuts),
                 np.maximum.reduceat(self.sizes, cuts), np.minimum.reduceat(self.counts, cuts))
        self.levels = [level]
        while len(level[1]) > 1:
            cuts = np.arange(0, len(level[1]), 2)
            level = (np.bitwise_or.reduceat(level[0], cuts), np.minimum.reduceat(level[1], cuts),
                     np.maximum.reduceat(level[2], cuts), np.minimum.reduceat(level[3], cuts))
            self.levels.append(level)

    def _may_link(self, level: int, i: int, j: int, percent: int) -> bool:
        """Could any member of node i overlap enough with any member of node j?"""
        union, small, large, count = self.levels[level]
        if 100 * min(large[i], large[j]) < percent * max(small[i], small[j]):
            return False
        shared = int(np.bitwise_count(union[i] & union[j]).sum())
        overlap = min(large[i] - max(0, count[i] - shared), large[j] - max(0, count[j] - shared))
        return (100 + percent) * overlap >= percent * (small[i] + small[j])

    def leaf_pairs(self, percent: int):
        """Walk the tree against itself; yield leaf pairs that may hold links."""
        stack = [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, i, j = stack.pop()
            if i != j and not self._may_link(level, i, j, percent):
                continue
            if level == 0:
                yield i, j
                continue
            below = len(self.levels[level - 1][1])
            left = [k for k in (2 * i, 2 * i + 1) if k < below]
            right = [k for k in (2 * j, 2 * j + 1) if k < below]
            pairs = [(a, b) for a in left for b in right if a <= b]
            stack.extend((level - 1, a, b) for a, b in sorted(pairs, key=lambda p: p[0] - p[1]))


def intersections(left: list[np.ndarray], right: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """Exact intersection sizes of every left set with every right set.

    Both sides become 0/1 matrices over the tokens of the left one, some
    columns at a time, so memory doesn't depend on the size of the sets' union.
    Many large sets are taken in halves.
    """
    for sets, other, axis in ((left, right, 0), (right, left, 1)):
        if len(sets) > 1 and sum(map(len, sets)) > SIDE_SHINGLES:
            half = len(sets) // 2
            parts = sets[:half], sets[half:]
            return np.concatenate([intersections(p, other, columns) if axis == 0 else intersections(other, p, columns)
                                   for p in parts], axis=axis)
    one, two = np.concatenate(left), np.concatenate(right)
    present = distinct(one)
    own, other = np.searchsorted(present, one), np.minimum(np.searchsorted(present, two), len(present) - 1)
    other[present[other] != two] = -1
    sides = [(np.repeat(np.arange(len(sets)), list(map(len, sets))), spots, len(sets))
             for sets, spots in ((left, own), (right, other))]
    overlap = np.zeros((len(left), len(right)), dtype=np.int64)
    for lo in range(0, len(present), columns):
        product = []
        for rows, spots, members in sides:
            inside = (spots >= lo) & (spots < lo + columns)
            block = np.zeros((members, min(columns, len(present) - lo)), dtype=np.float32)
            block[rows[inside], spots[inside] - lo] = 1
            product.append(block)
        overlap += (product[0] @ product[1].T).astype(np.int64)
    return overlap


def connect(sizes: np.ndarray, maps: list[np.ndarray], percent: int, side: np.ndarray | None = None,
            sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect the members as far as their similarity allows.

    Without ``sets`` a link means "the bitmaps allow it", with ``sets`` it is
    decided exactly. Members already connected are not compared again. With
    ``side`` only members of different sides are compared.
    """
    tree = SignatureTree(sizes, maps)
    order = tree.order
    label = np.arange(len(sizes))
    flank = None if side is None else side[order]
    found = []
    for i, j in tree.leaf_pairs(percent):
        rows, cols = slice(i * LEAF, (i + 1) * LEAF), slice(j * LEAF, (j + 1) * LEAF)
        own = label[rows]
        if own.min() == own.max() == label[cols].min() == label[cols].max():
            continue
        both = tree.sizes[rows][:, None] + tree.sizes[cols][None, :]
        parity = folded(tree.parity[rows] + tree.parity[cols])
        one, two = parity[:len(own)], parity[len(own):]
        step = max(1, (1 << 19) // two.size)        # wide bitmaps are compared a few rows at a time
        differ = np.concatenate([np.bitwise_count(one[k:k + step, None, :] ^ two[None, :, :]).sum(axis=2, dtype=np.int64)
                                 for k in range(0, len(one), step)])
        differ = np.maximum(differ, np.abs(tree.sizes[rows][:, None] - tree.sizes[cols][None, :]))
        link = (100 + percent) * (both - differ) >= 2 * percent * both
        if flank is not None:
            link &= flank[rows][:, None] != flank[cols][None, :]
        link &= own[:, None] != label[cols][None, :]
        if sets is not None and link.any():
            overlap = intersections([sets[k] for k in order[rows]], [sets[k] for k in order[cols]])
            link &= (100 + percent) * overlap >= percent * both
        for x in np.flatnonzero(link.any(axis=1)).tolist():
            p = i * LEAF + x
            for q in (np.flatnonzero(link[x] & (label[cols] != label[p])) + j * LEAF).tolist():
                if label[p] != label[q]:
                    label[label == label[q]] = label[p]
                    found.append((int(order[p]), int(order[q])))
    return found


def _pairs_batch(a: list[int], b: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _bitmaps(column: np.ndarray) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype=np.uint64) for value in column]


def _possible_links(classes: DataFrame, min_percent: int) -> DataFrame:
    """Links between classes that share a code and whose bitmaps allow a link."""
    listed = classes.select("doc_id", F.explode("codes").alias("code"))
    # Many codes are shared by the very same documents; one of them is enough to compare these.
    member = F.xxhash64("doc_id")
    shared = (listed.groupBy("code").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(member).alias("one"),
                                         F.bit_xor(F.xxhash64(member, F.lit(1))).alias("two")).where("members > 1")
              .groupBy("members", "one", "two").agg(F.min("code").alias("code")).select("code", "members"))
    members = listed.join(shared, "code").join(classes.select("doc_id", "size", "bits"), "doc_id")
    members = in_blocks(members, "doc_id", "members")
    keys = ["code", "block", "other"]

    def walk(batches):
        a, b = [], []
        for group in key_groups(batches, keys):
            ids = group["doc_id"]
            side = group["side"] if group["block"][0] != group["other"][0] else None
            for p, q in connect(group["size"], _bitmaps(group["bits"]), min_percent, side):
                a.append(int(ids[p]))
                b.append(int(ids[q]))
            if len(a) > 50_000:
                yield _pairs_batch(a, b)
                a, b = [], []
        yield _pairs_batch(a, b)

    return (members.select(*keys, "side", "doc_id", "size", "bits").repartition(*keys)
            .sortWithinPartitions(*keys, "doc_id").mapInArrow(walk, "a bigint, b bigint"))


def _decided_links(docs: DataFrame, classes: DataFrame, families: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Exact links inside each family, enough of them to connect its true groups."""
    # A family counts its rows, long texts several times, so that the sets of a block fit in memory.
    sized = families.join(classes.select(F.col("doc_id").alias("id"), "size"), "id")
    weight = sized.groupBy("root").agg(F.sum(F.greatest(F.lit(1.0), F.col("size") / ROW_SHINGLES)).alias("weight"))
    wanted = families.join(weight, "root").withColumnRenamed("id", "doc_id")
    texts = split_by_ids(docs.select("doc_id", "text"), families.select("id"))[0].join(wanted, "doc_id")
    keys = ["root", "block", "other"]

    def walk(batches):
        for group in batch_groups(batches, keys):
            rows, values = map(list, zip(*document_sets(group, shingle_words)))
            ids, sides, block, other = (group.column(c).to_numpy() for c in ("doc_id", "side", "block", "other"))
            ids, side = ids[rows], sides[rows] if block[0] != other[0] else None
            maps = [np.frombuffer(bitmaps(v), dtype=np.uint64) for v in values]
            found = connect(np.array([len(v) for v in values]), maps, min_percent, side, values)
            yield _pairs_batch([int(ids[p]) for p, _ in found], [int(ids[q]) for _, q in found])

    rows = in_blocks(texts, "doc_id", "weight")
    return (rows.select(*keys, "side", "doc_id", "text").repartition(*keys)
            .sortWithinPartitions(*keys, "doc_id").mapInArrow(walk, "a bigint, b bigint"))


def ngram_components(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of at least ``min_percent`` / 100.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable by links, itself included).

    A text that is null, empty or only separators has an empty set and links
    with nothing. Rows that share an id are one document: what one links with,
    all do. A row without an id links with nothing and gets no component. An
    empty table gives an empty result.
    """
    return _grouped(docs, shingle_words, min_percent).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Per row its id, the print of its set and its component."""
    profiles = _prints(docs, shingle_words)
    valid = profiles.where("size > 0 AND doc_id IS NOT NULL")
    smallest = valid.groupBy(*PRINT).agg(F.min("doc_id").alias("first_id"))
    copies = valid.select("doc_id", "size", "low", "high").join(smallest, PRINT)
    classes = _candidates(docs, smallest.select("first_id"), shingle_words, min_percent)
    families = components(_possible_links(classes, min_percent))
    links = _decided_links(docs, classes, families, shingle_words, min_percent)
    roots = components(links.union(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return (profiles.select("doc_id", *PRINT).join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", *PRINT, F.coalesce("root", "doc_id").alias("component_id")))


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all ``documents``: three-word shingles, similarity 0.9 or more."""
    return ngram_components(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, min_percent=90)


def _one_per_text(docs: DataFrame, shingle_words: int) -> DataFrame:
    """One row, as ``doc``, of those with the same id (or none) and the same set of shingles, next to the set's print."""
    schema = StructType().add("doc", StructType(docs.schema.fields))
    for name in PRINT:
        schema.add(name, LongType())

    def prints(batches):
        for batch in batches:
            columns = np.zeros((3, batch.num_rows), dtype=np.uint64)
            texts = pa.RecordBatch.from_arrays([pc.struct_field(batch.column("doc"), "text")], ["text"])
            for row, shingles in document_sets(texts, shingle_words):
                columns[:, row] = set_print(shingles)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(signed(c)) for c in columns)], ["doc", *PRINT])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc")).mapInArrow(prints, schema)
    return rows.groupBy(F.col("doc.doc_id").alias("id"), *PRINT).agg(
        F.min_by("doc", F.coalesce("doc.text", F.lit(""))).alias("doc"))


def one_per_group(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents that link with nothing stay. Of rows that share an id, one per
    text stays. So it is with rows without an id, unless a document with an id
    has the same text. Texts with equal sets of shingles count as the same. All
    columns of ``docs`` are returned unchanged.
    """
    groups = saved(_grouped(docs, shingle_words, min_percent))
    other_id = max(docs.columns, key=len) + "_"     # a name that no column has
    ids = groups.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(other_id)).agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("copy"), F.count(F.lit(1)).alias("n"))
    dropped, repeated = ids.where("copy").select(other_id), ids.where("NOT copy AND n > 1").select(other_id)

    def without(rows: DataFrame, out: DataFrame) -> DataFrame:
        asked, kept = split_by_ids(rows, out)
        return kept.union(asked.join(out, asked["doc_id"] == F.col(other_id), "left_anti"))

    if repeated.isEmpty() and groups.where("doc_id IS NULL").isEmpty():
        return without(docs, dropped)
    once = without(docs.where(docs["doc_id"].isNotNull()), dropped.union(repeated))
    again = _one_per_text(docs.join(repeated, docs["doc_id"] == F.col(other_id), "left_semi").union(docs.where(docs["doc_id"].isNull())),
                          shingle_words)
    known = (groups.where("size > 0").groupBy(*PRINT).agg(F.count("doc_id").alias("named"), F.count(F.lit(1)).alias("rows"))
             .where("named > 0 AND named < rows"))
    copied = again["id"].isNull()
    for name in PRINT:
        copied &= again[name] == known[name]
    return once.union(again.join(known, copied, "left_anti").select("doc.*"))
