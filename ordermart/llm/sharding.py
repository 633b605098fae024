"""Shards of nearly equal bytes that keep equal texts together.

Texts are put in order of their hash. Contiguous stretches of that order are
the atomic units; the smallest capacity with which `shards` stretches hold
everything is found by binary search with a greedy check, and the order is
cut there. Spark sums the units, and a bounded number of sums (at most
`STRETCHES` plus 64 * `PARTS` a shard), whatever
the size of the input, reach the driver.

All copies of a text share a shard unless they alone exceed a fair share of
all bytes; such a group is cut between its rows. A null text has no bytes and
counts as an equal text of every other null. Rows without an id, repeated
rows and ties all get their own slot; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored

#: Stretches of the hash order, and parts that the rows of a large group fall into.
STRETCHES, PARTS = 1 << 16, 1 << 6
#: A group is large from this share of a shard on; so there are at most 64 per shard.
LARGE = 1 / 64


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity with which `shards` contiguous runs of `sizes` hold all of them."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([*sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Indexes at which the second and later shards begin.

    No shard exceeds the smallest capacity; within that, each cut lies as near
    as possible to an even split of what is left.
    """
    if not sizes:
        return [0] * (shards - 1)
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for k in range(1, shards):
        even = ends[at] + (ends[-1] - ends[at]) / (shards - k + 1)
        near = bisect_left(ends, even)
        near -= near > at and even - ends[near - 1] < ends[near] - even
        latest = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, earliest[shards - k]), latest)
        cuts.append(at)
    return cuts


def _cut_units(units: list, shards: int) -> list[int]:
    """First unit of each shard after the first, from the units' (unit, bytes) in order."""
    fair = sum(b for _, b in units) / shards
    groups: dict[int, int] = {}
    for unit, size in units:
        groups[unit // PARTS] = groups.get(unit // PARTS, 0) + size
    firsts, sizes = [], []
    for unit, size in units:
        if firsts and unit // PARTS == firsts[-1] // PARTS and groups[unit // PARTS] <= fair:
            sizes[-1] += size
        else:
            firsts.append(unit)
            sizes.append(size)
    past = units[-1][0] + 1 if units else 0
    return [firsts[i] if i < len(firsts) else past for i in minimax_cuts(sizes, shards)]


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (from 0, without gaps) of every row.

    A row's size is the UTF-8 bytes of its text plus 8.
    """
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("group"),
        ),
        "sharding",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    sums = rows.groupBy("group").agg(F.sum("size").alias("size"))
    large = [r["group"] for r in sums.where(F.col("size") > total * LARGE / shards).collect()]

    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    apart = F.when(F.col("group").isin(large), (F.pmod("group", F.lit(4096)) + 1) * PARTS + part).otherwise(0)
    stretch = F.shiftrightunsigned("group", 48) * (4097 * PARTS)
    rows = rows.withColumn("unit", (stretch + apart).cast("long"))
    units = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    firsts = _cut_units(sorted((r["unit"], r["size"]) for r in units.select("unit", "size").collect()), shards)

    shard: Column = F.lit(0)
    for first in firsts:
        shard = shard + (F.col("unit") >= first).cast("int")
    before = Window.partitionBy("shard").orderBy("unit")
    begins = units.withColumn("shard", shard).select(
        "unit", "shard", (F.sum("rows").over(before) - F.col("rows")).alias("begin")
    )
    within = Window.partitionBy("unit").orderBy("doc_id", "text_crc32")
    return rows.join(begins, "unit").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.row_number().over(within) - 1).alias("slot")
    )


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shards of all documents by the law `bytes`; growth by one shard moves rows freely."""
    placed = shard_by_bytes(docs, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
