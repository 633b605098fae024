"""Exact join of texts whose sets of word shingles overlap by a Jaccard share.

1. A set's tokens are put in one order, by hash. Two similar sets must share
   several tokens of their extended prefixes, so only those are looked at.
2. Prefix tokens that no other text has are dropped. A set with too few left
   is similar to none. Of the others, the rarest tokens become signatures: a
   rare token alone, frequent tokens of one class in pairs, and as many as it
   takes for similar sets to have a signature in common.
3. Of the sets that are left, the tokens that only one has are counted. They and
   a parity sketch of the others bound how far two sets are apart, so closely
   that few pairs pass which aren't similar. Those are verified on whole texts.
4. Sets with a common signature are compared: first all with the one that has
   the fewest tokens of its own, which connects a large group of near copies
   with one comparison each, then those still in different components.

Texts with equal sets are joined as one, so copies cost nothing. Null texts and
texts without words have an empty set and link with nothing. Rows without an
id link with nothing and have no component. Repeated rows share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.scratch import stored
from ordermart.llm.words import mix, ngram_hashes, word_hashes

#: Texts that share a token until which it counts as rare, and 64-bit words of a parity sketch.
RARE, SKETCH = 64, 8
TEXTS_AT_ONCE = 1000


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of n words; fewer words are one run."""
    words, bounds = word_hashes(texts)
    grams = ngram_hashes(words, n)
    return [
        np.unique(grams[a : b - n + 1]) if b - a >= n else ngram_hashes(words[a:b], max(1, b - a))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]


def spare(size: int, percent: int) -> int:
    """Tokens of a set of this size that a similar set may lack."""
    return size * (100 - percent) // 100


def extension(size: int) -> int:
    """Tokens that a prefix is extended by: so many are shared by similar sets' prefixes."""
    return 2 + size // 16


def signatures(size: int, percent: int, shared: list[tuple[int, int]]) -> set[int]:
    """Signatures of a set from the (texts, token) of its prefix that other texts have too.

    Python hashes tuples of integers alike in every process.
    """
    smallest = size - spare(size, percent)  # of the similar sets
    prefix = min(size, spare(size, percent) + extension(size))
    missing = spare(size, percent) + extension(size) - extension(smallest)
    found: set[int] = set()
    for band in {size.bit_length(), smallest.bit_length()}:
        classes = max(1, (1 << band) // 64)
        wanted, seen = missing + 1 - (prefix - len(shared)), {}
        for texts, token in sorted(shared):
            if wanted <= 0:
                break
            if texts <= RARE:
                found.add(token)
                wanted -= 1
                continue
            earlier = seen.setdefault(token % classes, [])
            found.update(hash((band, other, token)) for other in earlier)
            wanted -= bool(earlier)
            earlier.append(token)
    return found


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, SKETCH words whose bits tell whether odd numbers of tokens fall on them."""
    bits = 64 * SKETCH
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = (np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(20)) % np.uint64(bits)
    odd = np.bincount(rows * bits + places.astype(np.int64), minlength=len(sets) * bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).reshape(len(sets), SKETCH)


def _sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, version (a hash of the text), size, node (a hash of the whole set), prefix and sketch of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(part.column(1), n)
                sizes = np.array([len(s) for s in sets])
                nodes = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64) + sizes.astype(np.uint64)
                prefixes = [s[: spare(len(s), percent) + extension(len(s))] for s in sets]
                ends = np.append(0, np.cumsum([len(p) for p in prefixes]))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64)))
                sketch = pa.FixedSizeListArray.from_arrays(pa.array(_sketches(sets).ravel()), SKETCH).cast(pa.list_(pa.int64()))
                columns = [part.column(0), part.column(2), pa.array(sizes), pa.array(mix(nodes).view(np.int64)), lists, sketch]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    long, longs = F.lit(0).cast("long"), F.array(F.lit(0).cast("long"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    schema = rows.select("doc_id", "version", long.alias("size"), long.alias("node"), longs.alias("prefix"), longs.alias("sketch")).schema
    return rows.mapInArrow(run, schema)


def _signed(sets: DataFrame, percent: int) -> DataFrame:
    """signature, node, size and sketch of the sets that may be similar to others."""
    tokens = sets.where("size > 0").select(F.explode("prefix").alias("token"), "node")
    texts = tokens.groupBy("token").agg(F.count("*").alias("texts"), F.min("node").alias("a"), F.max("node").alias("b"))
    shared = texts.where("a <> b").select("token", "texts").join(tokens, "token")
    grouped = shared.groupBy("node").agg(F.collect_set(F.struct("texts", "token")).alias("shared"))
    each = sets.where("size > 0").groupBy("node").agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                list(signatures(size, percent, [(x["texts"], x["token"]) for x in shared]))
                for size, shared in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())
            ]
            kept = pa.array([bool(f) for f in found])
            columns = [*batch.columns[:3], pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "sketch", "signatures"]).filter(kept)

    return each.join(grouped, "node").select("node", "size", "sketch", "shared").mapInArrow(
        sign, "node long, size long, sketch array<long>, signatures array<long>"
    )


def _lone_tokens(texts: DataFrame, n: int) -> DataFrame:
    """node, lone (tokens that no other text of `texts` has) and their parity sketch, where there are any."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(part.column(1), n)
                nodes = np.repeat(part.column(0).to_numpy(), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(sets).view(np.int64))], ["node", "token"])

    owned = texts.select("node", "text").mapInArrow(tokens, "node long, token long").groupBy("token")
    lone = owned.agg(F.count("*").alias("texts"), F.min("node").alias("node")).where("texts = 1")
    place = F.pmod(F.shiftrightunsigned("token", 20), F.lit(64 * SKETCH))
    words = [F.bit_xor(F.expr(f"if(place div 64 = {i}, shiftleft(1L, int(place % 64)), 0L)")) for i in range(SKETCH)]
    return lone.withColumn("place", place).groupBy("node").agg(F.count("*").alias("lone"), F.array(*words).alias("lone_sketch"))


def _profiles(signed: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """`signed` with lone tokens counted and taken out of the sketch, less the sets that have too many of them."""
    lone = F.coalesce("lone", F.lit(0))
    shared = F.when(F.col("lone").isNull(), F.col("sketch")).otherwise(F.zip_with("sketch", "lone_sketch", lambda x, y: x.bitwiseXOR(y)))
    found = signed.join(_lone_tokens(texts, n), "node", "left").where(100 * (F.col("size") - lone) >= percent * F.col("size"))
    rank = F.shiftleft(lone, 40).bitwiseOR(F.shiftrightunsigned(F.xxhash64("node"), 24))
    return found.select("node", "size", lone.alias("lone"), shared.alias("sketch"), rank.alias("rank"), "signatures")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Whether sizes, lone tokens and parity sketches leave room for the wanted overlap."""
    differ = (F.bit_count(F.get(f"{a}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(i)))) for i in range(SKETCH))
    lone = F.col(f"{a}.lone") + F.col(f"{b}.lone")
    room = (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    fits = 100 * F.least(f"{a}.size", f"{b}.size") >= percent * F.greatest(f"{a}.size", f"{b}.size")
    # The sketches are only looked at where the cheaper conditions hold.
    return fits & ((100 + percent) * lone <= room) & ((100 + percent) * sum(differ, lone) <= room)


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole texts are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                kept = []
                for x, y in zip(shingle_sets(part.column(2), n), shingle_sets(part.column(3), n)):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    kept.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    other = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    Texts link when their sets of n-word shingles have a Jaccard share of at
    least `percent`; component_id is the smallest doc_id that links reach.
    """
    sets = stored(_sets(docs, n, percent), "shingles")
    signed = stored(_signed(sets.where("doc_id IS NOT NULL"), percent), "signatures")
    owners = sets.where("doc_id IS NOT NULL AND size > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("version", "doc_id").alias("version")
    )
    wanted = signed.select("node").join(owners, "node")
    versions = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    texts = stored(versions.join(wanted, ["doc_id", "version"]).dropDuplicates(["node"]).select("node", "text"), "texts")
    profiles = stored(_profiles(signed, texts, n, percent), "profiles")

    by = profiles.select(F.explode("signatures").alias("signature"), "node", "rank")
    centres = by.groupBy("signature").agg(F.min("rank").alias("centre"))
    near = by.join(centres, "signature").where("rank <> centre").select("node", "centre").distinct()
    one, other = profiles.drop("signatures").alias("a"), profiles.drop("signatures").alias("b")
    near = near.join(one, F.col("a.node") == near["node"]).join(other, F.col("b.rank") == F.col("centre"))
    near = near.where(_may_link(percent, "a", "b")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    links = stored(_verified(near, texts, n, percent), "links")

    roots = connected_components(links)
    placed = profiles.join(roots, "node", "left").select(
        F.explode("signatures").alias("signature"), "node", "rank", "size", "lone", "sketch", F.coalesce("root", "node").alias("root")
    )
    # Two sets of different components are never both in that of the centre, so one side leaves it out.
    ends = F.min("root").alias("low"), F.max("root").alias("high"), F.min_by("root", "rank").alias("main")
    split = placed.groupBy("signature").agg(*ends).where("low <> high")
    open_ = stored(placed.join(split.select("signature", "main"), "signature"), "open")
    rest = open_.where("root <> main").alias("a").join(
        open_.alias("b"),
        (F.col("a.signature") == F.col("b.signature"))
        & ((F.col("b.root") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
        & (F.col("a.root") != F.col("b.root"))
        & _may_link(percent, "a", "b"),
    )
    rest = rest.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    roots = connected_components(links.union(_verified(rest, texts, n, percent)))

    members = owners.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = members.join(smallest, "root").select("node", "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sets.join(components, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def document_components(docs: DataFrame) -> DataFrame:
    """Components of all documents by three-word shingles that overlap by nine tenths."""
    return similar_documents(docs, n=3, percent=90)


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """`docs` without those that are similar to one with a smaller id, in one step or several.

    Rows that share an id go or stay together.
    """
    groups = similar_documents(docs, n, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
