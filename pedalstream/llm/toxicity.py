"""Toxicity scores by logistic regression trained with FTRL-proximal.

Features are hashed words, word stems (the first bytes of a word), pairs of
neighbouring words and pairs with one word between them.  Every coordinate has
its own learning rate, and the L1 term keeps the weights of most coordinates at
exactly zero, so the model that tasks receive is a short list of weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.hashing import byte_table, hash_words, mixed, text_bytes
from pedalstream.llm.samples import counted, labelled_features
from pedalstream.llm.text import slices

BITS = 20
STEM = 4
BIAS = 0


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(feature, text) of every word, stem, pair and skip-pair, in no order."""
    words, ends, stems = hash_words(data, bounds, byte_table(letters_only=True), STEM)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
    kinds, owners = [words, mixed(stems + np.uint64(1))], [owner, owner]
    for gap in (1, 2):
        inside = owner[gap:] == owner[:-gap]
        kinds.append(mixed(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])[inside])
        owners.append(owner[gap:][inside])
    return (np.concatenate(kinds) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def distinct_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, owner = word_features(data, bounds)
    order = np.argsort(owner, kind="stable")
    return counted(features[order], np.searchsorted(owner[order], np.arange(len(bounds))), BITS)


def fit(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    epochs: int = 3,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 3.0,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights of all coordinates; ``BIAS`` is on in every text and not shrunk."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        shrink = np.where(at == BIAS, 0.0, l1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - shrink, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for label, features, _counts in rows:
            at = np.concatenate([[BIAS], features[features != BIAS]])
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    return weights(np.arange(1 << BITS)).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, label: str, usable, rows: int = 12_000) -> np.ndarray:
    """Fit on at most ``rows`` labelled documents for which ``usable`` holds."""
    return fit(labelled_features(documents, labels, label, usable, rows, distinct_features))


def score_texts(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text.

    Null, empty and wordless texts get the score of the bias alone.
    """
    known = np.flatnonzero(weights)
    model = documents.sparkSession.sparkContext.broadcast((known, weights[known]))

    def run(batches):
        dense = np.zeros(1 << BITS, np.float32)
        dense[model.value[0]] = model.value[1]
        bias, dense[BIAS] = float(dense[BIAS]), 0
        for batch in slices(batches, "text", 1 << 20):
            features, owner = word_features(*text_bytes(batch.column("text")))
            weighty = dense[features] != 0
            once = np.unique((owner[weighty] << BITS) | features[weighty])
            total = np.bincount(once >> BITS, dense[once & ((1 << BITS) - 1)], batch.num_rows)
            score = 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
