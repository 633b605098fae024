"""Benchmark passages inside documents, exact or slightly edited.

An item that occurs with at most e edits shares most of its character q-grams
with the document, all near one diagonal (place in the document less place in
the item). So shared q-grams are counted in overlapping bands of diagonals,
bands that reach the q-gram lemma's bound are kept, and one alignment over each
stretch of such bands finds all copies there. Letter case and the amount of white space don't count.

Documents are read once, without a shuffle; the benchmark is broadcast in
blocks of bounded size. Null and empty texts hold nothing. Items shorter than
`SHORTEST` are no evidence and match nothing. Repeated documents and repeated
items are reported once a row, and each copy of an item in a document by itself.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.llm.words import SPACE, text_bytes

Q = 12
#: Edits allowed per byte of an item, and the fewest bytes of an item that counts.
EDITS, SHORTEST = 0.05, 40
#: Benchmark text in one broadcast block, about.
BLOCK_BYTES = 16 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[SPACE] = 32
_TABLE_BITS = 22
#: Shared q-grams counted at a time; repeated characters have very many.
HITS_AT_ONCE = 1 << 21


def _characters(data: np.ndarray) -> str:
    return data.tobytes().decode("utf-8", "surrogateescape")


def _folded(text: str) -> bytes:
    return text.casefold().encode("utf-8", "surrogateescape")


def plain(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded bytes with one space for each run of white space, and where each was among the folded bytes."""
    if data.max(initial=0) > 127:
        data = np.frombuffer(_folded(_characters(data)), np.uint8)
    space = SPACE[data]
    kept = np.flatnonzero(~space | ~np.append(True, space[:-1]))
    return _LOWER[data[kept]], kept


def character_places(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Characters of a text that the given places among its case-folded bytes come from."""
    if data.max(initial=0) < 128:
        return places
    return np.searchsorted(np.cumsum([len(_folded(c)) for c in _characters(data)]), places, "right")


def qgrams(data: np.ndarray) -> np.ndarray:
    """32-bit hash of the Q bytes from each place on."""
    one = data.astype(np.uint32) + np.uint32(1)
    two = one[:-1] * np.uint32(0x01000193) + one[1:]
    four = two[:-2] * np.uint32(0x9E3779B1) + two[2:]
    eight = four[:-4] * np.uint32(0x85EBCA6B) + four[4:]
    out = eight[:-4] * np.uint32(0xC2B2AE35) + four[8:]
    out ^= out >> np.uint32(15)
    return out * np.uint32(0x2C1B3C6D)


def edits_allowed(length: int) -> int:
    return int(length * EDITS)


def fewest_shared(length: int) -> int:
    """q-grams that an item shares with any text at most `edits_allowed` away."""
    return length - Q + 1 - Q * edits_allowed(length)


class BenchmarkIndex:
    """The q-grams of some items, sorted, with their items and places."""

    def __init__(self, items: list[tuple]):
        plains = [(i, plain(np.frombuffer(t.strip().encode(), np.uint8))[0]) for i, t in items if t]
        self.items = [(i, t) for i, t in plains if len(t) >= SHORTEST]
        grams = [qgrams(t) for _, t in self.items]
        order = np.argsort(all_grams := np.concatenate([np.empty(0, np.uint32), *grams]), kind="stable")
        self.grams = all_grams[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.empty(0, int), *(np.arange(len(g)) for g in grams)]).astype(int)[order]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.grams >> np.uint32(32 - _TABLE_BITS)] = True
        lengths = np.array([len(t) for _, t in self.items], int)
        self.wanted = np.array([fewest_shared(n) for n in lengths], int)
        self.least = int(self.wanted.min(initial=1 << 30))
        self.edits = edits_allowed(int(lengths.max(initial=0)))

    def find(self, data: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the items in one text's plain bytes."""
        if len(data) < SHORTEST // 2 or not self.items:
            return []
        grams = qgrams(data)
        at = np.flatnonzero(self.table[grams >> np.uint32(32 - _TABLE_BITS)])
        if len(at) < self.least:
            return []
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        each = last - first
        if each.sum() < self.least:
            return []
        # Each diagonal lies in two bands, so that some band holds all within the edit budget.
        half = 2 * self.edits + 1
        offset = int(self.place.max())
        width = (len(data) + offset) // half + 2
        tallies = []
        parts = np.searchsorted(np.cumsum(each), np.arange(HITS_AT_ONCE, each.sum(), HITS_AT_ONCE))
        for start, n, x in zip(*(np.split(v, parts) for v in (first, each, at))):
            hits = np.repeat(start - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum()) if len(n) else n
            key = self.item[hits] * width + (np.repeat(x, n) - self.place[hits] + offset) // half
            tallies.append(tally(key))
        keys, place = np.unique(np.concatenate([k + more for k, _ in tallies for more in (0, 1)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([n for _, n in tallies for _ in (0, 1)]))
        keys = keys[counts >= self.wanted[keys // width]]
        found: set[tuple[int, int, int, int]] = set()
        for stretch in np.split(keys, np.flatnonzero((np.diff(keys) > 1) | (np.diff(keys // width) > 0)) + 1):
            if len(stretch):
                k, b = divmod(int(stretch[0]), width)
                text = self.items[k][1]
                low = max(0, (b - 1) * half - offset - self.edits)
                high = (b + len(stretch)) * half - offset + len(text) + self.edits
                found.update((k, *span) for span in copies(text, data[low:high], low))
        return without_overlaps(found)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs; keys close together are counted without sorting."""
    low = int(keys.min(initial=1 << 62))
    if int(keys.max(initial=0)) - low > 4 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys - low)
    found = np.flatnonzero(counts)
    return found + low, counts[found]


def copies(item: np.ndarray, region: np.ndarray, at: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the copies of `item` in `region`, which begins at `at`; those with the fewest edits first."""
    allowed = edits_allowed(len(item))
    edits = edit_row(item, region, free_start=True)
    ends = np.flatnonzero(edits <= allowed)
    free = np.ones(len(region) + 1, bool)
    taken = np.zeros(len(region), bool)
    for end in ends[np.argsort(edits[ends], kind="stable")].tolist():
        if free[end]:
            low = max(0, end - len(item) - allowed)
            low += int(np.flatnonzero(np.append(True, taken[low:end]))[-1])
            row = edit_row(item[::-1], region[low:end][::-1], free_start=False)
            start = end - int(row.argmin())
            if row.min() <= allowed:
                yield at + start, at + end, int(row.min())
                taken[start:end] = True
                free[start + 1 : end + len(item) - allowed] = False


def without_overlaps(spans: set[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of (item, start, end, edits) that overlap for one item, those with the fewest edits."""
    kept: list[tuple[int, int, int, int]] = []
    for span in sorted(spans, key=lambda s: (s[3], s)):
        at = bisect(kept, span)
        before, after = kept[at - 1 : at], kept[at : at + 1]
        if not any(k == span[0] and start < span[2] and span[1] < end for k, start, end, _ in before + after):
            kept.insert(at, span)
    return kept


def edit_row(item: np.ndarray, region: np.ndarray, free_start: bool) -> np.ndarray:
    """For each end in `region`, the fewest edits that turn `item` into a part that ends there.

    With `free_start` the part may begin anywhere, else it begins at 0.
    """
    steps = np.arange(len(region) + 1, dtype=np.int32)
    row = np.zeros(len(steps), np.int32) if free_start else steps.copy()
    for k, byte in enumerate(item):
        step = np.empty_like(row)
        step[0] = k + 1
        np.minimum(row[1:] + 1, row[:-1] + (region != byte), out=step[1:])
        row = np.minimum.accumulate(step - steps) + steps
    return row


def _leaks(texts: pa.Array, index: BenchmarkIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits), the span in characters of the row's text."""
    data, offsets = text_bytes(texts)
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        if b - a >= SHORTEST // 2:
            text, kept = plain(data[a:b])
            if leaks := index.find(text):
                items, starts, ends, edits = np.array(leaks).T
                first, last = (character_places(data[a:b], kept[x]) for x in (starts, ends - 1))
                for k, start, end, n in zip(*(x.tolist() for x in (items, first, last + 1, edits))):
                    yield row, k, start, end, n


def _blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of the whole benchmark, each over about `BLOCK_BYTES` of text."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    n = 1 + int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for k in range(n):
        yield BenchmarkIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, start and end (characters) and edits of each benchmark item in each document."""
    item = benchmark.schema["item_id"].dataType
    long = T.LongType()
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", item), T.StructField("start", long), T.StructField("end", long), T.StructField("edits", long)])
    arrow = to_arrow_schema(schema)

    def found_in(index: BenchmarkIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_leaks(batch.column(1), shared.value))
                ids = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
                items = [shared.value.items[r[1]][0] for r in rows]
                columns = [items, *([r[n] for r in rows] for n in (2, 3, 4))]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([ids, *arrays], arrow.names)

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, map(found_in, _blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    place = docs.columns.index("text")

    def without(rows: DataFrame, index: BenchmarkIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                kept[[row for row, *_ in _leaks(batch.column(place), shared.value)]] = False
                yield batch.filter(pa.array(kept))

        return rows.mapInArrow(clean, docs.schema)

    return reduce(without, _blocks(benchmark), docs)
