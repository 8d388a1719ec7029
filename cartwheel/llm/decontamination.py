"""Find benchmark questions in documents, also when their numbers or names were changed.

Words are reduced to a template: numbers, names and units become typed
placeholders, letter case and punctuation go. Every window of template words
of a benchmark item is looked up in the documents, and every window of its
plain lower-case words too: capitals make names of words, so a copy in other
letter case has another template. In a window with changed values the names
must fit together: if it says "Ann" twice, the document must also use one name
at both places. Numbers may change freely. A document that covers
enough of an item this way, or a long enough passage of it, holds the item,
word for word or re-parameterised.

The benchmark travels to the documents in parts of bounded size, so documents
are never shuffled, whatever the size of either table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ship_with_tasks
from cartwheel.llm.words import Slice, flags, mix, split_words, text_slices, window_hashes, without_punctuation

ship_with_tasks(__name__)

WINDOW_WORDS = 8
LEAST_WORDS = 5             # shorter items can't be told from chance
LEAST_COVERED = 0.5
LONG_RUN = 13               # unchanged words of one passage that are a leak whatever their share of the item
PART_WORDS = 2_000_000      # benchmark words sent to the tasks at once, at most about

NUMBER, NAME, UNIT = (int(code) for code in mix(np.array([101, 102, 103], dtype=np.uint64)))
# Units of measure that may follow a number, in lower case.
UNITS = ("mm cm m km inch inches feet foot yards miles mg g kg grams pounds ounces ml l liters litres gallons "
         "seconds minutes hours days weeks months years cents dollars euros pounds percent degrees mph kmh")


def lower_case(part: Slice) -> Slice:
    """The slice in lower case, letters beyond A-Z too; a sharp s equals the "SS" of capitals."""
    texts = pa.StringArray.from_buffers(part.rows, pa.py_buffer(part.bounds.astype(np.int32)), pa.py_buffer(part.data))
    _, bounds, data = pc.utf8_lower(texts).buffers()
    bounds = np.frombuffer(bounds, dtype=np.int32)[:part.rows + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[:bounds[-1]].copy()
    sharp = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] == 0x9F))
    data[sharp] = data[sharp + 1] = ord("s")
    return Slice(part.first, data, bounds, part.present)


def template_words(part: Slice, quoted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code and plain hash of every word, and where each text's words begin.

    A capital that opens a sentence doesn't make a name. The first word of a
    text opens one unless the text is ``quoted`` inside another sentence.
    """
    data = part.data
    letters, origin = without_punctuation(part)
    words = split_words(letters, lower=True)
    plain = words.hashes
    if (data >= 128).any():
        plain = split_words(without_punctuation(lower_case(part))[0], lower=True).hashes
    codes = plain.copy()
    if len(plain):
        initial = letters.data[words.starts]
        number = flags(b"0123456789")[initial]
        ended = np.cumsum(flags(b".!?\n")[data])[origin[words.starts]]
        opens = np.ones(len(plain), dtype=bool)
        opens[1:] = ended[1:] != ended[:-1]
        opens[words.first[:-1][words.first[:-1] < len(plain)]] = not quoted
        name = flags(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")[initial] & ~opens
        units = UNITS.encode()
        unit_hashes = split_words(Slice(0, np.frombuffer(units, np.uint8), np.array([0, len(units)]), np.ones(1, bool)), True).hashes
        codes[number] = NUMBER
        codes[name] = NAME
        after = np.flatnonzero(number[:-1]) + 1
        codes[after[np.isin(plain[after], unit_hashes)]] = UNIT
    return codes, plain, words.first


def longest_run(places: np.ndarray, same: np.ndarray) -> int:
    """Most words that are the ``same`` in one stretch of consecutive numbers in ``places``."""
    starts = np.flatnonzero(np.diff(places, prepend=places[:1] - 2) != 1)
    return int(np.add.reduceat(same.astype(np.int64), starts).max())


class TemplateIndex:
    """Windows of benchmark items, as templates and as plain words, sorted by hash."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        self.ids, self.codes, self.plain, openings = [], [], [], []
        for part in text_slices(texts):
            codes, plain, first = template_words(part)
            quoted = template_words(part, quoted=True)[0]
            for i in range(part.rows):
                if first[i + 1] - first[i] >= LEAST_WORDS and item_ids[part.first + i] is not None:
                    self.ids.append(item_ids[part.first + i])
                    self.codes.append(codes[first[i]:first[i + 1]])
                    self.plain.append(plain[first[i]:first[i + 1]])
                    openings.append(quoted[first[i]:min(first[i] + WINDOW_WORDS, first[i + 1])])
        self.windows = {}
        widths = [min(WINDOW_WORDS, len(c)) for c in self.codes]
        for width in set(widths):
            members = [k for k, w in enumerate(widths) if w == width]
            hashes = [window_hashes(words[k], width) for words in (self.codes, self.plain, openings) for k in members]
            item = np.repeat(members * 3, [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes])
            hashes = np.concatenate(hashes)
            order = np.lexsort((place, item, hashes))
            again = [np.diff(column[order].view(np.int64), prepend=column[order[:1]].view(np.int64) - 1) == 0
                     for column in (hashes, item, place)]
            order = order[~np.logical_and.reduce(again)]    # windows without names are the same both ways
            seen = np.zeros(1 << 16, dtype=bool)
            seen[hashes & np.uint64(0xFFFF)] = True
            self.windows[width] = hashes[order], item[order], place[order], seen

    def _fitting(self, item: int, starts: np.ndarray, width: int, shift: int, plain: np.ndarray) -> np.ndarray:
        """Those of the item's windows that the document holds word for word or with values that fit.

        A window with changed values needs a word outside its slots, or any
        list of names or numbers would match.
        """
        place = starts[:, None] + np.arange(width)
        own, other = self.plain[item][place], plain[place + shift]
        fits = (own == other).all(axis=1)
        rest = np.flatnonzero(~fits)
        if len(rest):
            own, other, codes = own[rest], other[rest], self.codes[item][place[rest]]
            slots = np.isin(codes, np.array([NUMBER, NAME, UNIT], dtype=np.uint64))
            fits[rest] = (slots | (own == other)).all(axis=1) & ~slots.all(axis=1)
            for i in range(width):
                for j in range(i):
                    names = (codes[:, i] == NAME) & (codes[:, j] == NAME)
                    fits[rest[names & ((own[:, i] == own[:, j]) != (other[:, i] == other[:, j]))]] = False
        return starts[fits]

    def find(self, plain: np.ndarray, windows: dict[int, np.ndarray]):
        """Yield (item id, share covered, copied word for word?) for one document.

        ``windows`` holds per width the document's hashes as template and as plain words.
        """
        covered: dict[int, np.ndarray] = {}
        exact: dict[int, np.ndarray] = {}
        long: set[int] = set()
        for width, (hashes, items, places, seen) in self.windows.items():
            kind, spots = np.nonzero(seen[windows[width] & np.uint64(0xFFFF)])
            own = windows[width][kind, spots]
            lo = np.searchsorted(hashes, own, side="left")
            hi = np.searchsorted(hashes, own, side="right")
            runs: dict[tuple[int, int], set[int]] = {}
            for spot, a, b in zip(spots[hi > lo].tolist(), lo[hi > lo].tolist(), hi[hi > lo].tolist()):
                for k in range(a, b):
                    runs.setdefault((int(items[k]), spot - int(places[k])), set()).add(int(places[k]))
            for (item, shift), starts in runs.items():
                fitting = self._fitting(item, np.array(sorted(starts)), width, shift, plain)
                if not len(fitting):
                    continue
                place = np.unique(np.add.outer(fitting, np.arange(width)))
                same = self.plain[item][place] == plain[place + shift]
                for words, found in ((covered, place), (exact, place[same])):
                    words.setdefault(item, np.zeros(len(self.codes[item]), dtype=bool))[found] = True
                if longest_run(place, same) >= LONG_RUN:
                    long.add(item)
        for item, words in sorted(covered.items()):
            if item in long or words.mean() >= LEAST_COVERED:
                yield self.ids[item], float(words.mean()), bool((exact[item] == words).all())


def _parts(benchmark: DataFrame):
    """The benchmark as indexes of bounded size."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    n_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = n_bytes // (6 * PART_WORDS) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield TemplateIndex([r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.string()))


def _matches(batch: pa.RecordBatch, index: TemplateIndex):
    for part in text_slices(batch.column("text")):
        codes, plain, first = template_words(part)
        hashes = {width: np.stack([window_hashes(codes, width), window_hashes(plain, width)]) for width in index.windows}
        for i in range(part.rows):
            lo, hi = int(first[i]), int(first[i + 1])
            own = {width: h[:, lo:max(lo, hi - width + 1)] for width, h in hashes.items()}
            for found in index.find(plain[lo:hi], own):
                yield part.first + i, *found


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns a row per document and item it holds: ``doc_id``,
    ``item_id``, ``covered`` (share of the item's words) and ``verbatim``
    (False where names, numbers or units were changed). A document holds an
    item from half of its words on, or from a passage with 13 unchanged words.
    Clean documents give no row.

    Null and empty texts match nothing, nor do items of fewer than five words
    or without an id. Repeated documents are reported once per row. An empty
    table on either side gives an empty result.
    """
    schema = "doc_id bigint, item_id bigint, covered double, verbatim boolean"
    result = docs.sparkSession.createDataFrame([], schema)
    for index in _parts(benchmark):

        def find(batches, index=index):
            for batch in batches:
                rows = list(_matches(batch, index))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()).take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.float64()),
                     pa.array([r[3] for r in rows], pa.bool_())], ["doc_id", "item_id", "covered", "verbatim"])

        result = result.union(docs.select("doc_id", "text").mapInArrow(find, schema))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _parts(benchmark):

        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in _matches(batch, index)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in all ``documents``."""
    return leaked_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
