"""Removal of long byte strings that occur more than once in a corpus.

A suffix array puts equal strings side by side, but sorting every suffix of a
corpus would move each byte many times. Here every string of the given length
names one anchor, a short string inside it chosen by content alone, so equal
strings name equal anchors. Stretches of strings that share an anchor are
grouped by it. Whole stretches that occur again are settled by their hashes;
the suffixes of the others are sorted, group by group.

The sort compares suffixes by polynomial prefix hashes: a binary search over
lengths finds how far two agree, so a comparison takes logarithmic time.
Strings that the hashes call equal are compared byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.bytetext import SLICE_BYTES, RangeHash, Texts, mix, text_slices
from eventlens.llm.staging import map_texts, prepare_workers, staged
from eventlens.sources.tables import read_table

LENGTH = 200
# Stretches of one anchor that are sorted together; more are dealt out by hash.
TOGETHER = 256
BROADCAST_ROWS = 1_000_000
# Strings that are looked up together across the parts of an anchor.
BLOCK = 16
NAMES = ["doc_id", "low", "high", "core", "strings", "places"]
STRETCH = "anchor long, whole long, doc_id long, first int, width int, at int"


def stretches(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings, by start, that name the same anchor.

    (anchor hash, hash of the whole stretch, row, first start in the row,
    number of further starts, place of the anchor behind the first start)
    """
    size = length // 3
    data, count = texts.data, len(texts.data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    ranges = RangeHash(data)
    grams = mix(ranges.windows(size))
    # The smallest hash in reach, the leftmost among equals: its place is in the low bits.
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    reach, span = length - size + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < reach:
        least = np.minimum(least[: span - reach], least[reach - span :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.searchsorted(texts.offsets, np.arange(len(data)), side="right") - 1
    inside = row[:count] == row[length - 1 :]
    new = np.ones(count, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (row[1:count] != row[: count - 1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], count) - 1
    first, last = first[inside[first]], last[inside[first]]
    at = anchor[first]
    whole = mix(ranges.of(first, last + length) + (at - first).astype(np.uint64))
    return grams[at], whole, row[first], first - texts.offsets[row[first]], last - first, at - first


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of all texts; texts shorter than ``length`` have none."""
    prepare_workers(docs.sparkSession)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_slices(batch.column(1)):
                anchor, whole, row, first, width, at = stretches(texts, length)
                columns = [anchor.view(np.int64), whole.view(np.int64), ids[texts.first_row + row]]
                columns += [x.astype(np.int32) for x in (first, width, at)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "whole", "doc_id", "first", "width", "at"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, STRETCH)


class SuffixSorter:
    """Sorts suffixes of a buffer within classes by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self._data, self._length = data, length
        self.ranges = RangeHash(data)
        self.whole = self.ranges.windows(length)
        self._steps = [1 << i for i in reversed(range(length.bit_length()))]

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes suffixes x and y share, up to ``length``."""
        shared = np.where(self.whole[x] == self.whole[y], self._length, 0)
        unlike = np.flatnonzero(shared == 0)
        x, y, found = x[unlike], y[unlike], np.zeros(len(unlike), np.int64)
        for step in self._steps:
            ends = found + step
            fits = ends <= self._length
            ends = np.where(fits, ends, found)
            same = fits & (self.ranges.of(x + found, x + ends) == self.ranges.of(y + found, y + ends))
            found[same] = ends[same]
        shared[unlike] = found
        return shared

    def before(self, x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix x comes before y; ``ties`` says it for equal ones."""
        shared = self.common(x, y)
        differ = shared < self._length
        at = np.where(differ, shared, 0)
        return np.where(differ, self._data[x + at] < self._data[y + at], ties)

    def sort(self, suffixes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(order by class and suffix, number of the class at each place).

        Mergesort from the bottom up, all merges of a width at once: a suffix
        moves by the number of suffixes in the neighbouring run before it.
        """
        order = np.argsort(classes, kind="stable")
        ordered = classes[order]
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        sizes = np.diff(np.append(starts, len(order)))
        number = np.repeat(np.arange(len(starts)), sizes)
        begin, size = starts[number], sizes[number]
        place = np.arange(len(order)) - begin
        width = 1
        while True:
            active = np.flatnonzero(size > width)
            if not len(active):
                return order, number
            own, base, total = place[active], begin[active], size[active]
            run = own // width
            right = (run & 1).astype(bool)
            low = np.minimum((run ^ 1) * width, total)
            from_here, high = low.copy(), np.minimum(low + width, total)
            mine = suffixes[order[active]]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                other = suffixes[order[base[open_] + middle]]
                # Of equal suffixes, those of the left run come first.
                earlier = self.before(other, mine[open_], right[open_])
                low[open_] = np.where(earlier, middle + 1, low[open_])
                high[open_] = np.where(earlier, high[open_], middle)
            target = base + (run >> 1) * 2 * width + own - run * width + (low - from_here)
            moved = order[active]
            order[target] = moved
            width *= 2

    def repeated(self, suffixes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Which suffixes share ``length`` bytes with another of their class."""
        found = np.zeros(len(suffixes), bool)
        if len(suffixes) < 2:
            return found
        order, number = self.sort(suffixes, classes)
        x, y = order[:-1], order[1:]
        pairs = np.flatnonzero((number[1:] == number[:-1]) & (self.whole[suffixes[x]] == self.whole[suffixes[y]]))
        x, y = x[pairs], y[pairs]
        equal = self.same_bytes(suffixes[x], suffixes[y])
        found[x[equal]] = True
        found[y[equal]] = True
        return found

    def same_bytes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Compare the strings at x and y themselves, eight bytes at a time."""
        eights = np.ndarray(max(0, len(self._data) - 7), np.uint64, self._data, strides=(1,))
        equal = np.ones(len(x), bool)
        for at in [*range(0, self._length - 7, 8), self._length - 8]:
            equal &= eights[x + at] == eights[y + at]
        return equal


def cut_pieces(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` stretches with their bytes, as ``piece``."""
    places = F.collect_list(F.struct("anchor", "part", "parts", "single", "first", "width", "at")).alias("places")
    by_doc = staged(wanted.groupBy("doc_id").agg(places), "wanted-stretches")
    few = wanted.count() <= BROADCAST_ROWS * 2 and by_doc.count() <= BROADCAST_ROWS
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(by_doc) if few else by_doc, "doc_id")
    piece = F.expr(f"substring(cast(text as binary), place.first + 1, place.width + {length})")
    return joined.select("doc_id", "text", F.explode("places").alias("place")).select("doc_id", "place.*", piece.alias("piece"))


def sort_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated starts among pieces of equal anchors.

    Rows without ``core`` give starts ``low`` to ``high`` found repeated. For
    anchors dealt out in parts, rows with ``core`` hold hashes of up to
    ``BLOCK`` neighbouring ``strings`` and of the bytes that they share. They
    ask for equals in other parts if they have ``places``; the others stand
    for strings that are known to be in a part.
    """
    schema = "doc_id long, low int, high int, core long, strings array<long>, places array<int>"

    def solve(rows):
        anchor, part, parts, single, doc_id, first, width, at, piece = zip(*rows)
        parts, single, doc_id, first, width, at = map(np.array, (parts, single, doc_id, first, width, at))
        data = np.frombuffer(b"".join(piece), np.uint8)
        base = np.cumsum([0] + [len(x) for x in piece])[:-1]
        group = np.cumsum([True] + [(a, b) != (c, d) for a, b, c, d in zip(anchor[1:], part[1:], anchor, part)])
        owner = np.repeat(np.arange(len(rows)), width + 1)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(width + 1) - width - 1, width + 1)
        suffixes = base[owner] + offset
        behind = at[owner] - offset  # how far the anchor lies behind the string's start
        sorter = SuffixSorter(data, length)
        found = sorter.repeated(suffixes, group[owner] * (length + 1) + behind)
        hit = np.flatnonzero(found & single[owner])
        if len(hit):
            cut = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)))
            low, high = hit[cut], hit[np.append(cut[1:], len(hit)) - 1]
            of = owner[low]
            starts = [pa.array((first[of] + offset[x]).astype(np.int32)) for x in (low, high)]
            none = [pa.nulls(len(of), kind) for kind in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([pa.array(doc_id[of]), *starts, *none], NAMES)
        dealt = np.flatnonzero(parts[owner] > 1)
        if not len(dealt):
            return
        asks = ~found[dealt] & single[owner[dealt]]
        strings = mix(sorter.whole[suffixes[dealt]] + behind[dealt].astype(np.uint64)).view(np.int64)
        block = behind[dealt] // BLOCK
        start = suffixes[dealt] + behind[dealt] - block * BLOCK
        cores = mix(sorter.ranges.of(start, start + length - BLOCK + 1) + block.astype(np.uint64)).view(np.int64)
        places, of = first[owner[dealt]] + offset[dealt], owner[dealt]
        for chosen, key in ((np.flatnonzero(asks), of), (np.flatnonzero(~asks), group[of])):
            _, once = np.unique(np.stack([key[chosen], strings[chosen]]), axis=1, return_index=True)
            chosen = chosen[once]
            chosen = chosen[np.lexsort((cores[chosen], key[chosen]))]
            if not len(chosen):
                continue
            new = np.append(True, (np.diff(cores[chosen]) != 0) | (np.diff(key[chosen]) != 0))
            cuts = np.append(np.flatnonzero(new), len(chosen)).astype(np.int32)
            head = chosen[new]
            asking = key is of
            nothing = pa.nulls(len(head), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_id[of[head]]), nothing, nothing, pa.array(cores[head]),
                pa.ListArray.from_arrays(cuts, strings[chosen]),
                pa.ListArray.from_arrays(cuts, places[chosen].astype(np.int32)) if asking else pa.nulls(len(head), pa.list_(pa.int32())),
            ], NAMES)

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > SLICE_BYTES and row[:2] != rows[-1][:2]:
                    yield from solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield from solve(rows)

    columns = ["anchor", "part", "parts", "single", "doc_id", "first", "width", "at", "piece"]
    return pieces.select(*columns).repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(run, schema)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``: sorted, disjoint byte ranges covered by repeated strings.

    Documents without any are left out.
    """
    found = staged(find_stretches(docs, length), "stretches")
    # Any one row stands for its equals; all its columns come from the same row.
    one = [F.first(c).alias(c) for c in ("doc_id", "first", "width", "at")]
    wholes = staged(found.groupBy("anchor", "whole").agg(F.count("*").alias("n"), *one), "whole-stretches")
    again = wholes.filter("n > 1").select("anchor", "whole")
    settled = found.join(staged(again, "settled-stretches"), ["anchor", "whole"], "left_semi")
    settled = settled.select("doc_id", F.col("first").alias("low"), (F.col("first") + F.col("width")).alias("high"))

    kinds = wholes.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).filter("kinds > 1 and least = 1")
    parts = F.ceil(F.col("kinds") / TOGETHER).cast("int")
    wanted = wholes.join(staged(kinds.select("anchor", parts.alias("parts")), "open-anchors"), "anchor")
    wanted = wanted.select("anchor", F.pmod("whole", "parts").cast("int").alias("part"), "parts", (F.col("n") == 1).alias("single"), "doc_id", "first", "width", "at")
    sorted_ = staged(sort_pieces(cut_pieces(docs, staged(wanted, "open-stretches"), length), length), "sorted-suffixes")

    # Strings of anchors dealt out in parts may be repeated in another part,
    # and only where the bytes that neighbouring strings share are.
    blocks = sorted_.filter("core is not null")
    cores = staged(blocks.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core"), "shared-cores")
    pairs = F.arrays_zip("strings", F.coalesce("places", F.transform("strings", lambda _: F.lit(-1)))).alias("pairs")
    strings = blocks.join(cores, "core").select("doc_id", pairs).select("doc_id", F.explode("pairs").alias("one"))
    asking = F.collect_list(F.when(F.col("one.1") >= 0, F.struct("doc_id", F.col("one.1").alias("low"), F.col("one.1").alias("high"))))
    across = strings.groupBy("one.strings").agg(F.count("*").alias("n"), asking.alias("asking")).filter("n > 1")
    across = across.select(F.explode("asking").alias("place")).select("place.*")
    starts = settled.union(sorted_.filter("core is null").select("doc_id", "low", "high")).union(across)

    def merge(batches):
        for batch in batches:
            merged = []
            for ranges in batch.column(1).to_pylist():
                low, high = np.array(sorted((x["low"], x["high"] + length) for x in ranges), np.int64).T
                reach = np.maximum.accumulate(high)
                new = np.append(True, low[1:] > reach[:-1])
                merged.append(np.stack([low[new], reach[np.append(np.flatnonzero(new)[1:], len(low)) - 1]], 1).ravel().tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, pa.list_(pa.int64()))], ["doc_id", "spans"])

    by_doc = starts.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    return staged(by_doc.mapInArrow(merge, "doc_id long, spans array<long>"), "repeated-spans")


def whole_characters(data: bytes, spans: list[int]) -> list[int]:
    """The edges of byte ranges moved outwards to where characters of UTF-8 text begin."""
    moved = []
    for i, at in enumerate(spans):
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at += 1 if i % 2 else -1
        moved.append(at)
    return moved


def remove_repeated(docs: DataFrame, length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Add ``kept``, the bytes outside repeated strings, with ``n_removed`` and ``n_spans``.

    Every place of a repeated string goes, also within one document. Null
    texts read as empty; texts under ``length`` bytes stay whole. Rows that
    repeat an id must have the same text. With ``characters``, those cut in
    part go too.
    """
    spans = repeated_spans(docs, length)
    few = spans.count() <= BROADCAST_ROWS
    joined = docs.drop("spans").withColumn("_id", F.col("doc_id").cast("long"))
    spans = spans.withColumnRenamed("doc_id", "_id")
    joined = joined.join(F.broadcast(spans) if few else spans, "_id", "left").drop("_id")
    names = [c for c in joined.columns if c not in ("kept", "n_removed", "n_spans")]
    at = [joined.columns.index(c) for c in names if c != "spans"]
    text_at, spans_at = joined.columns.index("text"), joined.columns.index("spans")
    fields = [T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]
    schema = T.StructType([joined.schema[i] for i in at] + fields)

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(text_at)):
                part = batch.slice(texts.first_row, len(texts))
                kept, removed, counts = [], [], []
                for i, spans in enumerate(part.column(spans_at).to_pylist()):
                    data, spans = texts.row_bytes(i), spans or []
                    edges = [0, *(whole_characters(data, spans) if characters else spans), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(len(data) - len(kept[-1]))
                    counts.append(len(spans) // 2)
                columns = [part.column(j) for j in at]
                columns += [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return joined.mapInArrow(run, schema)


def without_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated strings cut from ``text``; characters cut in part go too."""
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return remove_repeated(rows, length, characters=True).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digest of every document without strings of 200 bytes that occur again."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    found = remove_repeated(docs.select("doc_id", "text", size))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
