"""Features and scores of a text do not depend on the texts around it; texts made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import text_classifier
from ordermart.llm.quality_classifier import quality_features, structure
from ordermart.llm.words import word_hashes

TEXTS = [None, "", "one", "a b", "a b a b a b", "same words same words same words", "ends with a b", "a b c d e f", "x " * 5000, "É # 12 ! a,b\n"]


def rows(texts):
    ids, bounds = quality_features(pa.array(texts, pa.string()))
    return [ids[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])]


def test_a_text_has_the_same_features_wherever_it_stands():
    alone = [rows([t])[0] for t in TEXTS]
    assert rows(TEXTS) == alone
    assert rows(TEXTS[::-1] + TEXTS) == alone[::-1] + alone


def test_repeated_triples_are_counted_within_a_text():
    texts = pa.array(["a b c a b c", "a b c", "b c a"])
    words, bounds = word_hashes(texts)
    triples = structure(texts, words, bounds)[:, -3]
    assert np.allclose(triples, [1 / 6, 0, 0])


@pytest.mark.parametrize("size", [1, 20, 1 << 20])
def test_slices_keep_every_row(monkeypatch, size):
    monkeypatch.setattr(text_classifier, "SLICE", size)
    batch = pa.record_batch({"doc_id": pa.array(range(len(TEXTS))), "text": pa.array(TEXTS)})
    assert pa.Table.from_batches(text_classifier.parts([batch], "text")).to_pydict() == batch.to_pydict()
