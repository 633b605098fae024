"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode a space and the text. The byte offsets where tokens end
are kept in one dictionary per tokenizer, from end to number of tokens. The
ends that both have cut the text into groups; within a group every token of
one is linked with every token of the other. An id pair's count is the number
of documents of the whole corpus that hold it linked.

Neither vocabulary joins a character other than white space with a space behind
it, so both have an end there. Texts are cut at these places, and each distinct
part is encoded and aligned once by a task.

Documents are aligned in blocks of bounded size, which are stored with their
links as places in the block's list of distinct pairs. Only these lists are
shuffled and counted; each block then gets back one count per distinct pair.

Null and empty texts have no tokens, and neither has a text that one of the
tokenizers does not keep byte for byte. Repeated rows are documents of their
own. A very long text makes a block by itself.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

from ordermart.llm.scratch import stored
from ordermart.llm.tokens import PlainTokenizer, plain_tokenizer, tokenizer_file
from ordermart.llm.words import slices

#: Characters of text in a block, about, and characters that are read at a time.
BLOCK, SLICE = 8 << 20, 1 << 19
#: Aligned parts that a task remembers as recently used, and as many older ones.
REMEMBERED = 1 << 18
#: Links of a group beyond which equal ids are counted before they are linked.
WIDE = 1 << 12
#: A pair of ids as one number: the first id above this many bits of the second.
SHIFT = 20


class PieceTokenizer:
    """Ids of a sentencepiece vocabulary, which puts a space in front of a text, and their bytes."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError(f"{path} joins words; texts cannot be cut at spaces")
        self.bytes = [self._bytes(i, p) for i, p in enumerate(pieces)]
        self.space = [self.model.piece_to_id("▁")]

    def _bytes(self, i: int, piece: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.model.is_control(i) or self.model.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of a space and each text."""
        return [ids or self.space for ids in self.model.encode(texts, num_threads=1)]


piece_tokenizer = cache(PieceTokenizer)


def common_ends(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """For token byte lengths of two tokenizers: how many tokens of each lie before every offset where both end."""
    in_first = dict(zip(accumulate(first), range(1, len(first) + 1)))
    in_second = dict(zip(accumulate(second), range(1, len(second) + 1)))
    return [(in_first[e], in_second[e]) for e in sorted(in_first.keys() & in_second.keys())]


def align(first: list[int], second: list[int], ends: list[tuple[int, int]]) -> tuple[str, bytes, bytes]:
    """The groups written out, their linked pairs as numbers, and how often each pair is meant."""
    groups, pairs, often = [], [], {}
    i = j = 0
    for to, other_to in ends:
        if to - i == 1 == other_to - j:
            groups.append(f"{first[i]}|{second[j]}")
            pairs.append(first[i] << SHIFT | second[j])
        else:
            a, b = first[i:to], second[j:other_to]
            groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            if len(a) * len(b) <= WIDE:
                pairs += [x << SHIFT | y for x in a for y in b]
            else:
                a, b = Counter(a), Counter(b)
                often.update((len(pairs) + k, n * m) for k, (n, m) in enumerate(product(a.values(), b.values())))
                pairs += [x << SHIFT | y for x in a for y in b]
        i, j = to, other_to
    times = array("q", [1]) * len(pairs)
    for k, n in often.items():
        times[k] = n
    return ";".join(groups), array("q", pairs).tobytes(), times.tobytes()


class Aligner:
    """Aligns texts part by part and remembers parts."""

    def __init__(self, bpe: PlainTokenizer, piece: PieceTokenizer):
        self.bpe, self.piece = bpe, piece
        self.recent: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def learn(self, parts: set[str]) -> None:
        """Align the parts that are not among the recent ones."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        new = parts - self.recent.keys()
        self.recent.update((p, self.older[p]) for p in new & self.older.keys())
        new = list(new - self.older.keys())
        first_bytes, second_bytes = self.bpe.bytes, self.piece.bytes
        for part, second in zip(new, self.piece.encode(new)):
            first = self.bpe.ids(f" {part}")
            a, b = [first_bytes[i] for i in first], [second_bytes[i] for i in second]
            if b"".join(a) == b"".join(b) == f" {part}".encode():
                ends = common_ends(list(map(len, a)), list(map(len, b)))
                self.recent[part] = len(first), len(second), len(ends), *align(first, second, ends)
            else:
                self.recent[part] = None

    def documents(self, texts: list[str]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Each text's tokens of both kinds, groups, links and digest; its distinct pairs; and how often it links them."""
        parts = [self.bpe.parts(t) if t else [] for t in texts]
        self.learn(set().union(*parts))
        for found in parts:
            aligned = [self.recent[p] for p in found]
            if not aligned or None in aligned:
                yield (0, 0, 0, 0, ""), np.empty(0, np.int64), np.empty(0, np.int64)
                continue
            n_a, n_b, n_groups, groups, pairs, times = zip(*aligned)
            pairs, times = np.frombuffer(b"".join(pairs), np.int64), np.frombuffer(b"".join(times), np.int64)
            order = np.argsort(pairs)
            pairs = pairs[order]
            heads = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            yield (sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest), pairs[heads], np.add.reduceat(times[order], heads)


@cache
def aligner(rank_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a Python process, so that they share what it remembers."""
    return Aligner(plain_tokenizer(rank_file), piece_tokenizer(piece_file))


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PAIR = "place: int, a: int, b: int, holders: int"


def block_row(number: int, doc_ids: pa.Array, documents: list[tuple]) -> pa.RecordBatch:
    """A block as one row: its documents, its distinct pairs with the documents that hold each, and every document's links."""
    facts, pairs, times = zip(*documents)
    distinct, places, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    *counts, digests = zip(*facts)
    columns = [doc_ids, *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string())]
    listed = [np.arange(len(distinct)), distinct >> SHIFT, distinct & ((1 << SHIFT) - 1), holders]

    def one_list(arrays, names):
        return pa.ListArray.from_arrays([0, len(arrays[0])], pa.StructArray.from_arrays(arrays, names))

    return pa.record_batch({
        "block": pa.array([number], pa.int64()),
        "documents": one_list(columns, ["doc_id", *COUNTS, "groups_sha256"]),
        "pairs": one_list([pa.array(c.astype(np.int32)) for c in listed], [c.split(":")[0] for c in PAIR.split(", ")]),
        "sizes": pa.array([np.array(list(map(len, pairs)), np.int32).tobytes()], pa.binary()),
        "places": pa.array([places.astype(np.int32).tobytes()], pa.binary()),
        "times": pa.array([np.concatenate(times).astype(np.int32).tobytes()], pa.binary()),
    })


def align_blocks(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Documents (doc_id, text) aligned, one row per block."""

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, documents, size = [], [], 0
        for batch in batches:
            texts = batch["text"].fill_null("")
            for part in slices(pc.utf8_length(texts).to_numpy(), SLICE):
                some = texts[part].to_pylist()
                doc_ids.append(batch["doc_id"][part])
                documents += aligner(rank_file, piece_file).documents(some)
                size += sum(map(len, some))
                if size >= BLOCK:
                    yield block_row(number, pa.concat_arrays(doc_ids), documents)
                    number, doc_ids, documents, size = number + 1, [], [], 0
        if documents:
            yield block_row(number, pa.concat_arrays(doc_ids), documents)

    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    schema = f"""block bigint, documents array<struct<doc_id: {dict(docs.dtypes)['doc_id']}, {counts}, groups_sha256: string>>,
        pairs array<struct<{PAIR}>>, sizes binary, places binary, times binary"""
    return docs.select("doc_id", "text").mapInArrow(blocks, schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """`documents` that hold each id pair `a`, `b` linked, and whether no other `b` is linked with `a` in more."""
    pairs = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("holders").alias("documents"))
    pairs = stored(pairs, "pairs")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and what the corpus says about the links.

    `n_best` counts links whose pair is the commonest of its first id, and
    `count_sum` adds up the counts of all links' pairs.
    """
    blocks = stored(align_blocks(docs, rank_file, piece_file), "aligned")
    asked = blocks.select(F.col("block").alias("asked_by"), F.inline("pairs"))
    found = asked.join(pair_counts(blocks), ["a", "b"]).select("asked_by", "place", "documents", "best")

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        count = np.zeros(len(right), np.int64)
        best = np.zeros(len(right), np.int64)
        place = right["place"].to_numpy()
        count[place], best[place] = right["documents"].to_numpy(), right["best"].to_numpy()
        sizes, places, times = (np.frombuffer(left[c][0].as_py(), np.int32) for c in ("sizes", "places", "times"))
        bounds = np.append(0, np.cumsum(sizes))

        def per_document(weight):
            return np.diff(np.append(0, np.cumsum(weight[places] * times))[bounds])

        documents = pa.Table.from_struct_array(left["documents"].combine_chunks().flatten())
        return documents.append_column("n_best", pa.array(per_document(best))).append_column("count_sum", pa.array(per_document(count)))

    kept = blocks.select("block", "documents", "sizes", "places", "times")
    schema = kept.schema["documents"].dataType.elementType.add("n_best", LongType()).add("count_sum", LongType())
    return kept.groupBy("block").cogroup(found.groupBy("asked_by")).applyInArrow(finish, schema)


def aligned_documents(documents: DataFrame) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece vocabulary over every document."""
    return align_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
