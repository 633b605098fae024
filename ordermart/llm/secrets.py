"""Secrets in texts: credentials that were assigned, access keys, long
hexadecimal strings and well-known kinds of tokens.

One automaton for all rules reads every byte once and tells which stretches
may hold a secret; only there do the rules' own expressions find the exact spans.
A stretch ends at a byte that no rule can contain, so no secret is cut.

Null and empty texts hold no secrets. Repeated rows give equal spans, and
`redact_secrets` keeps all columns, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.automaton import Automaton, compile_patterns
from ordermart.llm.words import text_bytes


class Rule(NamedTuple):
    """`pattern` finds candidates; they count from `least` characters of `group` on."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_LINK = r"""["']?\x20*[:=]\x20*["']?"""
BASE_RULES = (
    Rule("assign", rf"{_NAME}{_LINK}([A-Za-z0-9+/_.=-]+)", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("cloud", r"AIza[A-Za-z0-9_-]+", 0, 39),
)


#: What every match that counts begins with or holds, one for each rule, for the automaton.
_SIGNS = (
    rf"{_NAME}{_LINK}[A-Za-z0-9+/_.=-]{{6}}",
    r"AKIA[A-Z0-9]{16}",
    r"[0-9a-f]{24}",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    r"gh[opsu]_[A-Za-z0-9]{4}",
    r"xox[abprs]-[A-Za-z0-9-]{4}",
    r"AIza[A-Za-z0-9_-]{4}",
)


@cache
def secret_automaton() -> Automaton:
    return compile_patterns(list(_SIGNS))


def secret_spans(texts: pa.Array, automaton: Automaton) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of each text's secrets in characters, by start, then in the rules' order."""
    data, offsets = text_bytes(texts)
    bounds = np.union1d(np.flatnonzero(automaton.resets[data]) + 1, offsets)
    begin, end = bounds[:-1], bounds[1:]
    long = end - begin > automaton.shortest - 1
    begin, end = begin[long], end[long]
    held = automaton.matches(data, begin, end)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    patterns = [re.compile(rule.pattern) for rule in RULES]
    for a, b in zip(begin[held].tolist(), end[held].tolist()):
        row = int(np.searchsorted(offsets, a, "right")) - 1
        shift = int(np.count_nonzero((data[offsets[row] : a] & 0xC0) != 0x80))
        part = data[a:b].tobytes().decode("latin-1")
        for k, (rule, pattern) in enumerate(zip(RULES, patterns)):
            for m in pattern.finditer(part):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    out[row].append((shift + m.start(), k, shift + m.end()))
    return [[(RULES[k].kind, start, end) for start, k, end in sorted(row)] for row in out]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end) of every row of `docs`."""
    automaton = docs.sparkSession.sparkContext.broadcast(secret_automaton())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = secret_spans(batch.column(1), automaton.value)
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    spans = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint>>").alias("spans")
    return docs.select("doc_id", "text").mapInArrow(find, docs.select("doc_id", spans).schema)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with each secret in `text` replaced by its kind in angle brackets."""
    automaton = docs.sparkSession.sparkContext.broadcast(secret_automaton())
    place = docs.columns.index(text)

    def mask(value: str, spans: list[tuple[str, int, int]]) -> str:
        parts, at = [], 0
        for kind, start, end in spans:
            if start >= at:
                parts += [value[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            spans = secret_spans(column, automaton.value)
            if any(spans):
                values = [mask(x, s) if s else x for x, s in zip(column.to_pylist(), spans)]
                columns = [*batch.columns]
                columns[place] = pa.array(values, column.type)
                batch = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield batch

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(docs: DataFrame) -> DataFrame:
    """Counts per base kind, all spans as text, and a digest of the base kinds' spans, for every document."""
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(F.filter("spans", lambda x: x["kind"] == F.lit(k))).cast("long").alias(f"n_{k}") for k in base]
    own = listed(F.filter("spans", lambda x: x["kind"].isin(base)))
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(own.cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
