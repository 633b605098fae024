"""Word-pair language model whose counts live in a log-frequency Bloom filter.

Spark counts all words and word pairs of the training texts. A count is kept
as its power of two: an n-gram of level q is put into the filter q times, once
for each level up to its own, and read back by asking for level 1, 2, ... until
one is missing. The filter is broadcast and bounded by `FILTER_BITS`. Where the
counts outgrow it, the rarest levels stay in a table instead, and the n-grams
that the filter lacks are joined with it, so every count has its say at any size.

A text's tokens are its words, A to Z in lower case, and one end. Null and
empty texts consist of the end. Repeated rows score alike, rows without an id
are scored too, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.scratch import stored
from ordermart.llm.text_classifier import held_out
from ordermart.llm.words import mix, word_hashes

#: Largest filter, parts that it is built in, bits per entry at least, and probes per entry.
FILTER_BITS, PARTS, ENTRY_BITS, PROBES = 1 << 29, 256, 12, 4
#: Weight of pairs against single words; added to each word's count.
PAIR_WEIGHT, ADDED = 0.3, 0.1
#: Most frequent words whose exact counts are broadcast, at most; the others are joined.
COMMON_WORDS = 1 << 20
TEXTS_AT_ONCE = 1000
#: Places of three levels in one number: of a pair, the word before and the word itself; a word whose level is known has none.
PAIR, BEFORE, SINGLE, COUNT_ONLY = 1, 1 << 8, 1 << 16, 0
_END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens and the n + 1 bounds of each text's tokens."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], _END), bounds + np.arange(len(bounds))


def pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; an end precedes the first."""
    return mix(mix(np.append(_END, words[:-1])) + words)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """size (1 or 2), key and count of every word and word pair of the column text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = tokens(batch.column(0))
            for size, keys in ((1, words), (2, pairs(words))):
                keys, counts = np.unique(keys, return_counts=True)
                columns = [np.full(len(keys), size, np.int32), keys.view(np.int64), counts]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "key", "count"])

    counted = docs.select("text").mapInArrow(count, "size int, key long, count long")
    return counted.groupBy("size", "key").agg(F.sum("count").alias("count"))


@dataclass
class FrequencyFilter:
    """Levels of n-grams by their keys, from `least` on; `means` holds the mean count of each level."""

    bits: np.ndarray  # bytes of all parts
    means: dict[int, np.ndarray]
    least: int

    @staticmethod
    def places(keys: np.ndarray, level: int, part_bits: int) -> Iterator[np.ndarray]:
        """Bits that stand for `level` of each key."""
        part = (keys >> np.uint64(56)) * np.uint64(part_bits)
        code = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        step = (code >> np.uint64(32)) | np.uint64(1)
        for k in range(PROBES):
            yield part + ((code + np.uint64(k) * step) & np.uint64(part_bits - 1))

    def levels(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Level of each key, 0 for those that the filter lacks."""
        keys, back = np.unique(keys, return_inverse=True)
        levels, asked = np.zeros(len(keys), int), np.arange(len(keys))
        for level in range(1, len(self.means[size])):
            held = np.ones(len(asked), bool)
            for place in self.places(keys[asked], level, len(self.bits) * 8 // PARTS):
                held &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
            asked = asked[held]
            if not len(asked):
                break
            levels[asked] = level
        return np.where(levels < self.least, 0, levels)[back]

    def chance(self, single, before, pair, whole: float, least=np.minimum, greatest=np.maximum):
        """Probability of a word by the mean counts of itself, the word before it and the two as a pair."""
        share = least(pair, before) / greatest(before, 1.0)
        return PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * (single + ADDED) / whole


def build_filter(counts: DataFrame) -> FrequencyFilter:
    """Put the n-grams of `counts` into a filter that is built part by part in tasks."""
    sums = counts.groupBy("size", "level").agg(F.count("*").alias("n"), F.avg("count").alias("mean")).collect()
    entries = {q: sum(r["level"] * r["n"] for r in sums if r["level"] >= q) for q in range(1, 65)}
    least = next(q for q in entries if entries[q] * ENTRY_BITS <= FILTER_BITS)
    part_bits = 1 << max(10, int(np.ceil(np.log2(max(1, entries[least]) * ENTRY_BITS / PARTS))))
    part_bits = min(part_bits, FILTER_BITS // PARTS)
    means = {size: np.zeros(66) for size in (1, 2)}
    for r in sums:
        means[r["size"]][r["level"]] = r["mean"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            keys, levels = (c.to_numpy() for c in batch.columns)
            keys = keys.view(np.uint64)
            for q in range(1, int(levels.max(initial=0)) + 1):
                wanted = keys[levels >= q]
                for places in FrequencyFilter.places(wanted, q, part_bits):
                    places = np.sort(places)
                    ends = np.searchsorted(places, np.arange(PARTS + 1, dtype=np.uint64) * np.uint64(part_bits))
                    for part in np.flatnonzero(np.diff(ends)).tolist():
                        own = places[ends[part] : ends[part + 1]] % np.uint64(part_bits)
                        parts.setdefault(part, np.zeros(part_bits // 8, np.uint8))
                        np.bitwise_or.at(parts[part], own >> np.uint64(3), np.uint8(1) << (own & np.uint64(7)).astype(np.uint8))
        for part, held in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([held.tobytes()])], ["part", "bits"])

    wanted = counts.where(F.col("level") >= least).select("key", "level")
    built = wanted.repartition(F.shiftrightunsigned("key", 56)).mapInArrow(build, "part long, bits binary")
    bits = np.zeros((PARTS, part_bits // 8), np.uint8)
    for row in built.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return FrequencyFilter(bits.ravel(), means, least)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of `docs` by counts of the column text of `training`.

    doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by exact word counts) and score (by the
    levels of word and pair counts).
    """
    level = (F.floor(F.log2("count")) + 1).cast("int")
    counts = stored(count_ngrams(training).withColumn("level", level), "ngrams")
    words = counts.where("size = 1")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = build_filter(counts)

    sizes = {r["level"]: r["n"] for r in words.groupBy("level").agg(F.count("*").alias("n")).collect()}
    common = next(q for q in range(1, 66) if sum(n for k, n in sizes.items() if k >= q) <= COMMON_WORDS)
    table = words.where(F.col("level") >= common).select("key", "count").toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    whole = total + ADDED * (distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((model, keys[order], table.column("count").to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, known_counts = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words, bounds = tokens(part.column(1))
                both = pairs(words)
                single, pair = model.levels(words, 1), model.levels(both, 2)
                before = np.append(model.levels(np.array([_END]), 1), single[:-1])
                chance = model.chance(model.means[1][single], model.means[1][before], model.means[2][pair], whole)

                found = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                exact = known[found] == words if len(known) else np.zeros(len(words), bool)
                base = np.log10((np.where(exact, known_counts[found] if len(known) else 0, 0) + ADDED) / whole)

                # What the filter and the common words lack is asked of the table.
                lacks = [(level == 0) & (model.least > 1) for level in (single, before, pair)]
                asked = [
                    (words, lacks[0], SINGLE),
                    (words, ~exact & ~lacks[0] & (common > 1), COUNT_ONLY),
                    (np.append(_END, words[:-1]), lacks[1], BEFORE),
                    (both, lacks[2], PAIR),
                ]
                place = np.concatenate([np.flatnonzero(wanted) for _, wanted, _ in asked])
                order = np.argsort(place, kind="stable")
                place = place[order]
                key = np.concatenate([k[wanted] for k, wanted, _ in asked])[order]
                unit = np.repeat([u for *_, u in asked], [np.count_nonzero(wanted) for _, wanted, _ in asked])[order]
                levels = single * SINGLE + before * BEFORE + pair * PAIR
                rest = [place, key.view(np.int64), unit, levels[place]]
                columns = [
                    part.column(0),
                    pa.array(np.arange(row, row + part.num_rows)),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(exact.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(np.log10(chance), bounds[:-1])),
                    pa.array(np.add.reduceat(base, bounds[:-1])),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(place, bounds), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(rest, asked_fields)], fields=asked_fields),
                    ),
                ]
                row += part.num_rows
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    asked_type = "array<struct<place: int, key: bigint, unit: int, levels: int>>"
    asked_fields = [pa.field("place", pa.int32()), pa.field("key", pa.int64()), pa.field("unit", pa.int32()), pa.field("levels", pa.int32())]
    kinds = {"row": "long", "n_tokens": "long", "n_known": "long", "score": "double", "base": "double", "rest": asked_type}
    schema = docs.select("doc_id", *(F.lit(None).cast(t).alias(n) for n, t in kinds.items())).schema
    scored = stored(docs.select("doc_id", "text").mapInArrow(score, schema), "scored")

    rare = counts.where(F.col("level") < F.when(F.col("size") == 1, max(common, model.least)).otherwise(model.least))
    asked = scored.select("row", F.inline("rest")).withColumn("size", F.when(F.col("unit") == PAIR, 2).otherwise(1))
    uncounted = F.col("unit").isin(SINGLE, COUNT_ONLY) & (F.col("level") < common)
    by_token = (
        asked.join(rare, ["key", "size"])
        .repartition("row")
        .groupBy("row", "place")
        .agg(
            F.max("levels").alias("old"),
            (F.max("levels") + F.sum(F.col("level") * F.col("unit"))).alias("new"),
            F.max(F.when(uncounted, F.col("count"))).alias("count"),
        )
    )

    def chance(levels: str) -> Column:
        means = {size: F.array(*map(F.lit, model.means[size].tolist())) for size in (1, 2)}
        one = [means[size][(F.col(levels) / unit).cast("int") % BEFORE] for size, unit in ((1, SINGLE), (1, BEFORE), (2, PAIR))]
        return model.chance(*one, whole, F.least, lambda a, b: F.greatest(a, F.lit(b)))

    more = by_token.groupBy("row").agg(
        F.count("count").alias("found"),
        F.sum(F.log10((F.col("count") + ADDED) / ADDED)).alias("more_base"),
        F.sum(F.log10(chance("new") / chance("old"))).alias("more_score"),
    )
    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents; a tenth of the ids is held out from training."""
    scores = score_texts(docs, docs.where(~held_out(10, 0)))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
