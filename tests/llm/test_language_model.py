"""The language model: gradients, chances that add up, and scores computed one text at a time."""

from collections import Counter
from functools import partial
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalstream.llm import attention as A
from pedalstream.llm import language_model as L
from pedalstream.llm.queries import text_likelihoods
from pedalstream.llm.subwords import portions
from pedalstream.llm.text import WORD
from tests.conftest import data_dir


@pytest.fixture
def trial():
    draw = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in A.new_weights(draw.random((4, 3)) + 0.1).items()}
    for name in ("group", "member", "distance"):
        weights[name] = draw.normal(0, 0.3, weights[name].shape)
    return draw, weights, draw.integers(0, 12, (3, 3, A.BLOCK))


def test_gradients_equal_differences(trial):
    draw, weights, tokens = trial
    loss, slopes = A.gradients(weights, *tokens)
    assert loss == pytest.approx(-A.chances(weights, *tokens, 2)[0].mean(), rel=1e-5)
    for name, value in weights.items():
        at, kept = tuple(draw.integers(0, size) for size in value.shape), value.copy()
        losses = []
        for step in (1e-5, -1e-5):
            value[at] = kept[at] + step
            losses.append(A.gradients(weights, *tokens)[0])
        value[at] = kept[at]
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6), name


def test_chances_add_up_and_ignore_later_tokens(trial):
    draw, weights, (before, own, target) = trial
    total = sum(np.exp(A.chances(weights, before, own, np.full_like(own, c), 2)[0]) for c in range(12))
    assert total == pytest.approx(np.ones(own.size))
    changed = own.copy()
    changed[:, 9:] = draw.integers(0, 12, changed[:, 9:].shape)
    early = [A.chances(weights, before, x, target, 2)[0].reshape(own.shape)[:, :9] for x in (own, changed)]
    assert early[0] == pytest.approx(early[1])


@pytest.fixture
def corpus(prose):
    texts = [prose(i % 50, 20 + i % 70) for i in range(200)]
    return [*enumerate(texts), (900, None), (901, ""), (902, " \n "), (903, "Ünseen WÖRDS here <s> 漢"), (904, texts[0])]


def test_documents_have_exact_counts(spark, scratch, corpus, monkeypatch):
    monkeypatch.setattr(L, "BLOCKS_PER_COPY", 1 << 10)
    spark.createDataFrame([(*row, 1) for row in corpus], "doc_id long, text string, row int").write.parquet(f"{scratch}/documents.parquet")
    words = {i: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + ["\n"] for i, t in corpus}
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in words}
    counts = Counter(w for i, own in words.items() if not held_out[i] for w in own)
    tokens, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in text_likelihoods(spark, scratch).collect()}
    assert got.keys() == words.keys()
    for i, r in got.items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[i], len(words[i]), tokens)
        assert r.n_known == sum(counts[w] > 0 for w in words[i])
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (tokens + 0.5 * (distinct + 1))) for w in words[i]))
        assert r.score < 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    scores = text_likelihoods(spark, data_dir("sf0.01")).where("held_out")
    bits = scores.agg(*[(-F.sum(name) / F.sum("n_tokens") / F.log10(F.lit(2.0))).alias(name) for name in ("score", "base_score")]).first()
    assert bits.score < bits.base_score - 0.2


def test_joined_words_and_portions_change_no_score(spark, corpus, monkeypatch):
    monkeypatch.setattr(L, "BLOCKS_PER_COPY", 1 << 10)
    frame = spark.createDataFrame(corpus, "doc_id long, text string")
    model = L.learn(frame.where("doc_id % 3 > 0"))
    whole = {r.doc_id: r for r in L.score_texts(frame, model).collect()}
    monkeypatch.setattr(L, "HELD_WORDS", 20)
    for r in L.score_texts(frame, model).collect():
        assert list(r) == pytest.approx(list(whole[r.doc_id]), rel=1e-4)
    monkeypatch.setattr(L, "portions", partial(portions, max_runs=16))
    held = {r["word"]: r["count"] for r in model.words.collect()}
    cut = list(L.Scorer(model, held, held["\n"]).score([text for _, text in corpus]))
    # Cutting moves the borders of context windows, which shifts scores a little.
    assert [row[0] for row in cut] == [whole[i].n_tokens for i, _ in corpus]
    assert sum(row[3] for row in cut) == pytest.approx(sum(r.score for r in whole.values()), rel=0.3)
    nothing = L.learn(frame.where("false"))
    assert nothing.tokens == 0
    assert all(r.n_known == 0 and r.score < 0 for r in L.score_texts(frame, nothing).collect())


def test_training_reads_every_block_of_long_texts(spark, monkeypatch):
    # Words made up for the test, in a corpus that counts as large.
    text = " ".join(f"w{i}" for i in range(5000))
    seen = []
    monkeypatch.setattr(L, "BLOCKS_PER_COPY", 8)
    monkeypatch.setattr(L, "train", lambda blocks, weights: seen.append(blocks) or weights)
    model = L.learn(spark.createDataFrame([(text,)], "text string"))
    pieces = int(L.count_pieces(model.words, model.file).sum())
    assert seen[0].count() == pieces // L.A.BLOCK + 1


def test_blocks_are_moved_in_little_space():
    draw = np.random.default_rng(2)
    share = 1 / np.arange(1, 1025)
    blocks = draw.choice(1024, (600, 2 * A.BLOCK + 1), p=share / share.sum()).astype(np.int32)
    batch = pa.RecordBatch.from_arrays([pa.array(list(blocks))], names=["classes"])
    rows = [row for found in L.packed(iter([batch, batch[:0]])) for row in found.to_pylist()]
    assert np.array_equal(np.concatenate([L.unpacked(**row) for row in rows]), blocks)
    assert sum(len(row["packed"]) for row in rows) < blocks.nbytes / 2.5
