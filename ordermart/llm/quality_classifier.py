"""Quality scores from a factorization machine over hashed words, structure
statistics and the text's length.

Every statistic becomes one of `LEVELS` binary features, so that the machine
can learn how, say, many symbols act together with short lines. Null and
empty texts score by their statistics, all at the lowest level; repeated rows
score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text_classifier import distinct_per_row, held_out, score_documents, train, training_sample
from ordermart.llm.words import ngram_hashes, text_bytes, word_hashes

#: Hash buckets for words, features that enter the machine, and labelled texts learned from, at most.
BUCKETS, TERMS, SAMPLE = 1 << 20, 256, 10_000
LEVELS = 16
THRESHOLD = 0.5

_CLASSES = {"capitals": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>", "marks": b"!?", "stops": b".,;:", "lines": b"\n"}


def _row_counts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def structure(texts: pa.Array, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Statistics of each text, one row each, every value from 0 to 1."""
    data, offsets = text_bytes(texts)
    n_bytes, n_words = np.diff(offsets), np.diff(bounds)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(_row_counts(table[data], offsets) / np.maximum(n_bytes, 1))
    rows = np.repeat(np.arange(len(n_words)), n_words).astype(np.uint64)
    left = np.repeat(bounds[1:], n_words) - np.arange(len(words))  # words from here to the text's end
    for n in (1, 3):
        # A text's share of words that are, or begin a triple that is, in it before.
        whole = np.flatnonzero(left >= n)
        grams = ngram_hashes(words, n)[whole] + rows[whole] * np.uint64(0x9E3779B97F4A7C15)
        repeated = left >= n
        repeated[whole[np.unique(grams, return_index=True)[1]]] = False
        columns.append(_row_counts(repeated, bounds) / np.maximum(n_words, 1))
    columns.append(np.minimum(1, n_bytes / np.maximum(n_words, 1) / 32))
    columns.append(np.minimum(1, np.log2(n_words + 1) / 20))
    return np.stack(columns, 1)


def quality_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's words, then a feature for the level of each statistic."""
    words, bounds = word_hashes(texts)
    ids, ends = distinct_per_row(words % np.uint64(BUCKETS), bounds, BUCKETS)
    values = structure(texts, words, bounds)
    levels = np.minimum(np.sqrt(values) * LEVELS, LEVELS - 1).astype(np.int64)
    levels += BUCKETS + np.arange(levels.shape[1]) * LEVELS
    ids = np.insert(ids, np.repeat(ends[1:], levels.shape[1]), levels.ravel())
    return ids, ends + np.arange(len(ends)) * levels.shape[1]


#: Room for the statistics' levels above the words' buckets.
SIZE = BUCKETS + 64 * LEVELS


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`, learned from `labels` (doc_id, label)."""
    return score_documents(docs, train(training_sample(docs, labels, sample), quality_features, SIZE, TERMS))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of all documents; a third of the ids is held out from learning."""
    labels = labels.where(~held_out(3, 1))
    scores = quality_scores(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return scores.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
