"""What the text classifiers share: a bounded labelled sample, the choice of
telling features, and scoring every document with a factorization machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.factorization import FactorizationMachine, fit
from ordermart.llm.words import slices

#: Maps a text column to feature ids below a fixed number, and the n + 1 bounds of each text's ids.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


#: Bytes of text whose features are computed at a time; a longer text is taken alone.
SLICE = 1 << 20


def parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that memory follows the bytes of their texts and not their rows."""
    for batch in batches:
        for part in slices(pc.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False), SLICE):
            yield batch.slice(part.start, part.stop - part.start)


def distinct_per_row(ids: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ids once, sorted; ids are below `size`."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = np.unique(rows * size + ids.astype(np.int64))
    return keys % size, np.searchsorted(keys, np.arange(len(bounds)) * size)


def training_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """text and label (0 or 1) of at most `limit` rows of `labels` (doc_id, label), picked by a hash of the id.

    Only this many ids are broadcast, and only their documents are read in full.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")


@dataclass
class TextClassifier:
    """A factorization machine over the features that tell the labels apart."""

    features: Features
    places: np.ndarray  # feature id -> place in the machine, or -1
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        ids, bounds = self.features(texts)
        return self.machine.scores(*_placed(self.places, ids, bounds))


def _placed(places: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = places[ids]
    kept = np.append(0, np.cumsum(at >= 0))
    return at[at >= 0], kept[bounds]


def train(sample: DataFrame, features: Features, size: int, terms: int) -> TextClassifier:
    """Fit on `sample` (text, label): its features are extracted in tasks and
    only their ids come to the driver. The `terms` features whose frequency
    differs most between the labels, in standard errors, enter the machine."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            ids, bounds = features(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1).cast(pa.int32())], ["ids", "label"])

    table = sample.select("text", "label").mapInArrow(extract, "ids array<int>, label int").toArrow()
    rows = table.column("ids").combine_chunks()
    rows = rows if isinstance(rows, pa.ListArray) else pa.concat_arrays(rows.chunks)
    ids = rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.append(0, np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    labels = table.column("label").to_numpy().astype(float)

    ones, n = labels.sum(), len(labels)
    found = np.bincount(ids, minlength=size)
    positive = np.bincount(ids, np.repeat(labels, np.diff(bounds)), minlength=size)
    share = (found + 1) / (n + 2)
    gap = (positive + share) / (ones + 1) - (found - positive + share) / (n - ones + 1)
    error = np.sqrt(share * (1 - share) * (1 / (ones + 1) + 1 / (n - ones + 1)))
    best = np.argsort(-np.abs(gap / error), kind="stable")[:terms]
    places = np.full(size, -1)
    places[np.sort(best[found[best] > 0])] = np.arange((found[best] > 0).sum())
    return TextClassifier(features, places, fit(*_placed(places, ids, bounds), labels, max(1, places.max() + 1)))


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """doc_id and score of every row of `docs`; the model is small and of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["doc_id", "score"])

    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def held_out(parts: int, part: int):
    """Whether a document's id falls into the part that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
