"""Training sequences of related documents, packed by lexical retrieval.

Documents are sorted over the whole input by the rarest terms that they share
with others, and each term's many documents by the next rarest, so that related
ones meet in a shard whatever file they come from. A document is in one shard;
relatives that share none of its rarest terms may be in another.

Each task builds an inverted BM25 index over the token ids of a shard of bounded
size. A seed document opens a window; the best
scoring documents not yet used fill it, whole where they fit, and the last one
is cut. What is left of it can be found again. So every window but the last of
a shard is full, and no document is dropped or repeated.

Null and empty texts consist of the end token alone. Rows without an id and
repeated rows are packed like any others; an empty table gives an empty
result. Only doc_id and text of the input are read.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ordermart.llm.scratch import stored
from ordermart.llm.words import slices

WINDOW, END = 2048, 1
#: Tokens in one inverted index, about, and at most twice as many; distinct words whose ids a task remembers, at most.
SHARD_TOKENS, REMEMBERED = 1 << 22, 1 << 20
#: Rarest terms of a seed that are looked up, and neighbours that are tried at a time.
QUERY_TERMS, NEIGHBOURS = 24, 16
#: Rarest shared terms by which documents are sorted into shards.
ROUTE_TERMS = 4
K1, B = 1.2, 0.75
#: Characters without a cut that the splitting expression takes; it runs out of stack on about a million spaces.
LONGEST = 1 << 16
#: Bytes of texts that are cut into words together, besides one text; distinct words encoded in one call.
BYTES, WORDS = 1 << 23, 1 << 12


#: How the tokenizer splits a text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class WordwiseTokenizer:
    """Token ids of whole texts by a byte-level BPE vocabulary, given as a rank file.

    Such a vocabulary never joins a character other than white space with a
    space behind it. So a text is cut there, and each distinct part is encoded
    only once. Parts that are too long for the splitting expression are encoded
    from the same vocabulary's .json file beside the rank file.
    """

    _runs = re.compile(r"\s ")
    _cut = re.compile(r"(?<=\S) ")
    # The same for Arrow, whose \s is ASCII alone: texts that are not cut at every space, and words that may join with the next.
    _white = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    _uneven, _open = rf"^ |{_white} ", rf"^\z|{_white}\z"

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.fallback = os.path.splitext(path)[0] + ".json"
        self.known: dict[str, bytes] = {}
        self.spaced = np.zeros(self.encoding.n_vocab, bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def parts(self, text: str) -> list[str]:
        """The text's parts; all but the first have lost the space in front."""
        return self._cut.split(text) if self._runs.search(text) or text[:1] == " " else text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        heads, tails = [], []
        for text in texts:
            head, *tail = self.parts(text)
            heads.append(head)
            tails.append(tail)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for part in set().union(*tails) - self.known.keys():
            self.known[part] = self._ids(f" {part}")
        look = self.known.__getitem__
        return [np.frombuffer(self._ids(h) + b"".join(map(look, t)), "<u4") for h, t in zip(heads, tails)]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the n + 1 bounds of each text's ids; no text is null.

        Each distinct word of the texts is encoded once. Texts with white space in
        front of a space are encoded one by one.
        """
        uneven = pc.match_substring_regex(texts, self._uneven)
        words = pc.split_pattern(pc.if_else(uneven, "", texts), " ")
        first, words = words.offsets.to_numpy(), words.flatten()
        coded = words.dictionary_encode()

        # A text's first word has no space in front.
        heads = [self._ids(h) for h in words.take(pa.array(first[:-1])).to_pylist()]
        for k in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)).tolist():
            heads[k] = self.encode([texts[k].as_py()])[0].tobytes()
        codes = coded.indices.to_numpy().copy()
        codes[first[:-1]] = len(coded.dictionary) + np.arange(len(heads))
        known = pa.concat_arrays([self._encode_words(coded.dictionary), pa.array(heads, pa.binary())])
        _, ends, ids = known.take(pa.array(codes)).buffers()
        return np.frombuffer(ids or b"", "<u4"), np.frombuffer(ends, np.int32)[first] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each of the words, which hold no space, with a space in front.

        In a row of words, the ids that begin with a space begin a word. A word that
        ends in white space would join with the next one, so it is encoded alone.
        """
        alone = pc.or_(pc.match_substring_regex(words, self._open), pc.greater(pc.utf8_length(words), LONGEST))
        order = np.argsort(alone.to_numpy(zero_copy_only=False), kind="stable")
        n = len(words) - (pc.sum(alone).as_py() or 0)
        cuts = pa.array(np.append(np.arange(0, n, WORDS), n), pa.int32())
        rows = pc.binary_join(pa.ListArray.from_arrays(cuts, words.take(pa.array(order[:n]))), " ").to_pylist()
        ids = [np.array(self.encoding.encode(f" {row}", allowed_special="all"), np.uint32) for row in rows]
        ids = np.concatenate([np.empty(0, np.uint32), *ids])
        bounds = np.append(np.flatnonzero(self.spaced[ids]), len(ids)).astype(np.int32) * 4
        found = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        rest = pa.array([self._ids(f" {w}") for w in words.take(pa.array(order[n:])).to_pylist()], pa.binary())
        return pa.concat_arrays([found, rest]).take(pa.array(np.argsort(order)))

    def _ids(self, part: str) -> bytes:
        if len(part) > LONGEST:
            return array("I", _whole_file(self.fallback).encode(part, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode(part, allowed_special="all")).tobytes()


@cache
def _whole_file(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def wordwise_tokenizer(path: str) -> WordwiseTokenizer:
    """One tokenizer for all tasks of a Python process, so that they share what it remembers."""
    return WordwiseTokenizer(path)


class Bm25Index:
    """Which of a few documents share the rare terms of a given one."""

    def __init__(self, documents: list[np.ndarray]):
        counted = [np.unique(d, return_counts=True) for d in documents]
        sizes = np.array([len(t) for t, _ in counted])
        terms = np.concatenate([t for t, _ in counted]).astype(np.int64)
        counts = np.concatenate([c for _, c in counted])
        owner = np.repeat(np.arange(len(documents)), sizes)
        length = np.array([len(d) for d in documents], float)
        found = np.bincount(terms)
        rarity = np.log(1 + (len(documents) - found + 0.5) / (found + 0.5))
        weight = rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * (length / length.mean())[owner]))
        order = np.argsort(terms, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.append(0, np.cumsum(found))
        self.queries = []
        for t, _ in counted:
            t = t[found[t] > 1]
            self.queries.append(t[np.argsort(found[t], kind="stable")[:QUERY_TERMS]])
        self.size = len(documents)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[list[int]]:
        """All unused documents that share a queried term, by falling score, `NEIGHBOURS` at a time."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[seed]]
        if not spans:
            return
        owners = np.concatenate([self.owner[s] for s in spans])
        scores = np.bincount(owners, np.concatenate([self.weight[s] for s in spans]), self.size) * unused
        while True:
            best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if self.size > NEIGHBOURS else np.arange(self.size)
            best = best[scores[best] > 0]
            if not len(best):
                return
            yield best[np.argsort(-scores[best], kind="stable")].tolist()
            scores[best] = 0


def pack(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that hold each token once."""
    index = Bm25Index(documents)
    start = [0] * len(documents)
    left = [len(d) for d in documents]
    unused = np.ones(len(documents), bool)
    sequence, room, following = 0, window, 0

    def put(k: int) -> tuple[int, int, int, int, int]:
        nonlocal sequence, room
        piece = k, start[k], min(left[k], room), sequence, window - room
        start[k] += piece[2]
        left[k] -= piece[2]
        room -= piece[2]
        unused[k] = left[k] > 0
        if not room:
            sequence, room = sequence + 1, window
        return piece

    while following < len(documents):
        if not unused[following]:
            following += 1
            continue
        seed, opened = following, sequence
        while unused[seed]:
            yield put(seed)
            opened = sequence if room < window else -1
        if opened < 0:
            continue
        for near in index.neighbours(seed, unused):
            for k in near:
                if sequence == opened and left[k] <= room:
                    yield put(k)
            for k in near:
                if sequence == opened and unused[k]:
                    yield put(k)
            if sequence != opened:
                break


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, row (a number of its own), ids (little-endian unsigned 32-bit, with the end) and doc_tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = wordwise_tokenizer(tokenizer)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for some in slices(pc.binary_length(texts).to_numpy(), BYTES):
                ids, bounds = words.encode_column(texts[some])
                whole = [np.append(ids[a:b], np.uint32(END)) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [np.arange(row, row + len(whole)), pa.array([x.tobytes() for x in whole], pa.binary()), [len(x) for x in whole]]
                row += len(whole)
                yield pa.RecordBatch.from_arrays([batch.column(0)[some], *map(pa.array, columns)], schema.names)

    kinds = {"row": T.LongType(), "ids": T.BinaryType(), "doc_tokens": T.LongType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in kinds.items())])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _terms(ids: pa.Array) -> Iterator[np.ndarray]:
    return (np.unique(np.frombuffer(x.as_buffer(), "<u4")) for x in ids)


def document_frequencies(encoded: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.concatenate([np.empty(0, np.int64), *_terms(batch.column(0))]).astype(np.int64)
            more = np.bincount(terms, minlength=len(found))
            more[: len(found)] += found
            found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "n"])

    counted = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (c.to_numpy() for c in counted.columns)
    out = np.zeros(int(terms.max(initial=0)) + 1, np.int64)
    out[terms] = n
    return out


def related_together(encoded: DataFrame) -> DataFrame:
    """The rows of `encoded`, dealt and sorted so that those with the same rarest shared terms are neighbours."""
    shared = encoded.sparkSession.sparkContext.broadcast(document_frequencies(encoded))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in batches:
            routes = []
            for terms in _terms(batch.column("ids")):
                terms = terms[found[terms] > 1]
                routes.append(terms[np.argsort(found[terms], kind="stable")[:ROUTE_TERMS]].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(routes, pa.list_(pa.int32()))], schema.names)

    schema = T.StructType([*encoded.schema, T.StructField("route", T.ArrayType(T.IntegerType()))])
    tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    # The row number lets copies of one text, which are equal in all else, fill several shards.
    order = ["route", F.xxhash64("ids"), "row"]
    routed = encoded.mapInArrow(route, schema).repartitionByRange(1 + tokens // SHARD_TOKENS, *order)
    return routed.sortWithinPartitions(*order).select(*encoded.columns)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents: doc_id, start, length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    `tokenizer` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        documents: list[np.ndarray] = []
        begin, held = TaskContext.get().partitionId() << 40, 0

        def packed() -> pa.RecordBatch:
            nonlocal begin, held
            pieces = list(pack(documents, window))
            k, start, length, sequence, offset = np.array(pieces, np.int64).T
            data = [documents[i][a : a + n].tobytes() for i, a, n, *_ in pieces]
            tokens = np.array([len(d) for d in documents])[k]
            columns = [start, length, pa.array(data, pa.binary()), tokens, sequence + begin, offset]
            owners = pa.concat_arrays(ids).take(pa.array(k))
            begin, held = begin + int(sequence[-1]) + 1, 0
            ids.clear()
            documents.clear()
            return pa.RecordBatch.from_arrays([owners, *map(pa.array, columns)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids.append(part.column(0))
                for x in part.column(1):
                    documents.append(np.frombuffer(x.as_buffer(), "<u4"))
                    held += len(documents[-1])
                if held >= 2 * SHARD_TOKENS:
                    yield packed()
        if documents:
            yield packed()

    kinds = {"start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType(), "doc_tokens": T.LongType(), "sequence_id": T.LongType(), "offset": T.LongType()}
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, t) for n, t in kinds.items())])
    names = schema.names
    encoded = stored(encode_documents(docs, tokenizer), "encoded")
    return related_together(encoded).select("doc_id", "ids").mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The packed pieces of all documents, with a checksum in place of their ids."""
    pieces = pack_documents(docs, tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
