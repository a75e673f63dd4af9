"""Text quality by supervised subword embeddings.

A document is the average of learned vectors: one for each hashed word, one for
each hashed run of four bytes, and one shared vector for each three-word window
that the text had before, through which the model sees repetition.  A softmax
over the average gives the class.  Vectors and output layer are trained together
by stochastic gradient descent in numpy.

As averaging and output layer are linear, a trained model boils down to one
number per bucket, which is all that scoring tasks receive.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.hashing import byte_ngrams, byte_table, hash_words, sums, text_bytes, word_windows
from pedalstream.llm.samples import labelled_features
from pedalstream.llm.text import slices

BITS = 18
NGRAM = 4
WORDS, REPEAT = 1 << BITS, 2 << BITS
BUCKETS = REPEAT + 1


class Subwords(NamedTuple):
    """Features of a slice of texts: n-grams by position, words, and repeated windows per text."""

    ngrams: np.ndarray
    blank: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    repeats: np.ndarray


def subwords(data: np.ndarray, bounds: np.ndarray) -> Subwords:
    table = byte_table(letters_only=False)
    ngrams, blank = byte_ngrams(data, bounds, NGRAM, BITS, table)
    words, ends, _ = hash_words(data, bounds, table)
    windows, window_ends = word_windows(words, ends, 3)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(window_ends))
    # The text's number in the high bits keeps equal windows of different texts apart.
    keys = np.sort((owner << np.uint64(44)) | (windows >> np.uint64(20)))
    again = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    repeats = np.bincount((keys[again] >> np.uint64(44)).astype(np.int64), minlength=len(bounds) - 1)
    return Subwords(ngrams, blank, (words >> np.uint64(64 - BITS)).astype(np.int64), ends, repeats)


def subword_counts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct buckets and their counts."""
    found = subwords(data, bounds)
    valid = np.ones(len(data), bool)
    valid[found.blank] = False
    features, counts, ends = [], [], [0]
    for i in range(len(bounds) - 1):
        span = slice(bounds[i], bounds[i + 1])
        parts = [found.ngrams[span][valid[span]].astype(np.int64), WORDS + found.words[found.word_bounds[i] : found.word_bounds[i + 1]]]
        bucket, count = np.unique(np.concatenate(parts), return_counts=True)
        if found.repeats[i]:
            bucket, count = np.append(bucket, REPEAT), np.append(count, found.repeats[i])
        features.append(bucket)
        counts.append(count)
        ends.append(ends[-1] + len(bucket))
    return np.concatenate(features), np.concatenate(counts), np.array(ends)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], dims: int = 12, epochs: int = 8, rate: float = 0.5, seed: int = 5) -> np.ndarray:
    """Log-odds of class 1 that a feature adds to its share of a text; the last entry is the bias."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    output, bias = np.zeros((dims, 2), np.float32), np.zeros(2, np.float32)
    shares = [(label, features, (counts / max(1, counts.sum())).astype(np.float32)) for label, features, counts in rows]
    steps, step = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in draw.permutation(len(shares)):
            label, features, share = shares[i]
            pace = np.float32(rate * (1 - step / steps))
            step += 1
            mean = share @ vectors[features]
            odds = np.exp(np.clip(mean @ output + bias, -30, 30))
            error = odds / odds.sum()
            error[label] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= pace * error
            # A text's features share the step, so a rare one still moves enough.
            vectors[features] -= pace * np.outer(share / max(share.max(initial=0), 1e-9), back)
    toward = output[:, 1] - output[:, 0]
    return np.append(vectors @ toward, bias[1] - bias[0]).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, label: str, usable, rows: int = 5_000) -> np.ndarray:
    """Fit on at most ``rows`` labelled documents for which ``usable`` holds."""
    return fit(labelled_features(documents, labels, label, usable, rows, subword_counts))


def score_texts(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text.

    Null and empty texts have no features and get the score of the bias alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        odds = shared.value
        for batch in slices(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch.column("text"))
            found = subwords(data, bounds)
            by_ngram = odds[found.ngrams]
            by_ngram[found.blank] = 0
            total = sums(by_ngram, bounds) + sums(odds[WORDS + found.words], found.word_bounds) + found.repeats * odds[REPEAT]
            size = np.maximum(np.diff(bounds) - NGRAM + 1, 0) + np.diff(found.word_bounds) + found.repeats
            score = 1 / (1 + np.exp(-np.clip(total / np.maximum(size, 1) + odds[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score.astype(np.float64))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
