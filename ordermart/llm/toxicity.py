"""Toxicity scores from a factorization machine over hashed words.

Besides each word's weight the machine learns how words act together, such as
an insult beside the mention of a group. Words count once per text, without
case and without any punctuation that touches them. Null and empty texts score as a text without any
telling word; repeated rows score alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text_classifier import distinct_per_row, held_out, score_documents, train, training_sample
from ordermart.llm.words import prefix_hashes, word_hashes

#: Hash buckets for words, those that enter the machine, and labelled texts learned from, at most.
BUCKETS, TERMS, SAMPLE = 1 << 20, 256, 10_000
#: Bytes of a word's beginning that count as a term of their own.
BEGINNINGS = (4, 5)
THRESHOLD = 0.3


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's distinct words and of how they begin, which inflected forms share."""
    plain = pc.replace_substring_regex(texts.cast(pa.large_string()), r"[!-/:-@\[-`{-~]+", " ")
    words, bounds = word_hashes(plain)
    terms = np.stack([words, *(prefix_hashes(plain, n) for n in BEGINNINGS)], 1).ravel()
    return distinct_per_row(terms % np.uint64(BUCKETS), bounds * (1 + len(BEGINNINGS)), BUCKETS)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`, learned from `labels` (doc_id, label)."""
    model = train(training_sample(docs, labels, sample), word_features, BUCKETS, TERMS)
    return score_documents(docs, model)


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents; a quarter of the ids is held out from learning."""
    labels = labels.where(~held_out(4, 2))
    scores = toxicity_scores(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return scores.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
