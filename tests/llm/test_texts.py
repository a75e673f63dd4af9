"""Rules, languages, classifiers: against plain definitions and held-out labels."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pedalstream.llm import language_id, quality_rules, subword_quality, toxicity
from pedalstream.llm.hashing import byte_table, hash_words, text_bytes, word_windows
from pedalstream.llm.samples import held_out


def test_word_hashes_follow_the_words():
    texts = ["a bc  a", None, "", "bc", " a\tbc x é", "é", "x" * 3000]
    words, bounds, _ = hash_words(*text_bytes(pa.array(texts)), byte_table(letters_only=False))
    want = [w for t in texts for w in (t or "").replace("\t", " ").split(" ") if w]
    assert len(words) == len(want) == bounds[-1]
    assert len({(w, h) for w, h in zip(want, words.tolist())}) == len(set(want)) == len(set(words.tolist()))
    windows, ends = word_windows(words, bounds, 2)
    assert np.diff(ends).tolist() == [2, 0, 0, 1, 2, 1, 1]


def test_rule_measures(spark):
    text = "a b c x a b c\n\na b c | d\n \na b c | d"
    rows = [(1, text), (2, None), (3, ""), (4, " é # $"), (1, text), (None, "x")]
    frame = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in quality_rules.rule_ledger(frame).collect()}
    assert tuple(got[1])[1:7] == (17, 17, 2, 1, 16, 3)
    assert tuple(got[2])[1:] == tuple(got[3])[1:] == (0, 0, 0, 0, 0, 0, 1)
    assert tuple(got[4])[1:6] == (3, 4, 2, 0, 0)
    ledger = quality_rules.rule_ledger(frame)
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_rules.ablation(ledger).collect()}
    # All are short, but only the null and the empty text break no other rule.
    assert found["too_few_words"] == (6, 2) and found["repeated_phrases"] == (2, 0)
    assert quality_rules.ablation(ledger.where("false")).count() == 0


def test_rare_languages_are_learned_too(spark, prose):
    known = [(i, prose(i, 30), "aa") for i in range(600)] + [(600 + i, prose(i, 30, "xu qi zö"), "bb") for i in range(2)]
    frame = spark.createDataFrame(known, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(frame, rows=20)
    assert profiles.languages == ["aa", "bb", "und"]
    texts = frame.selectExpr("doc_id", "text", "string(null) declared", "string(null) host", "string(null) suffix")
    got = language_id.identify_languages(texts, profiles).collect()
    assert all(r.accepted and r.language == ("aa" if r.doc_id < 600 else "bb") for r in got)


def test_languages_from_all_evidence(spark, prose):
    tongues = {"aa": "ka lo mi re", "bb": "sta gru fle ost", "cc": "ijo uza ewi oqo"}
    known = [(i, prose(i, 80, tongues[lang]), lang) for i, lang in enumerate(list(tongues) * 20)]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert profiles.languages == ["aa", "bb", "cc", "und"]
    rows = [(i, prose(1000 + i, 60, s), None, f"{lang}.example.net", "net") for i, (lang, s) in enumerate(list(tongues.items()) * 10)]
    rows += [
        (100, None, None, "bb.example.net", "net"),
        (101, "", "cc-CC", None, None),
        (102, None, None, None, None),
        (103, "Кириллица здесь не знакома никому из трёх языков совсем", None, None, None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    got = {r.doc_id: r for r in language_id.identify_languages(frame, profiles).collect()}
    assert len(got) == len(rows)
    assert all(got[i].language == list(tongues)[i % 3] and got[i].accepted for i in range(30))
    assert (got[100].language, got[101].language) == ("bb", "cc")
    assert not got[102].accepted and not got[103].accepted and got[103].language == "und"
    assert language_id.identify_languages(frame.where("false"), profiles).count() == 0


def test_texts_without_evidence_follow_their_host(spark, prose):
    known = [(i, prose(i, 80, s), lang) for i, (lang, s) in enumerate([("aa", "sta gru fle ost"), ("bb", "ka lo mi re")] * 20)]
    profiles = language_id.learn_profiles(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = [(i, prose(500 + i, 60, "ka lo mi re") if i < 3 else "ok", None, "h", None) for i in range(33)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    assert {r.language for r in language_id.identify_languages(frame, profiles).collect()} == {"bb"}


def made_up_corpus(spark, prose, spoil):
    """Documents of which every third one is spoiled, with labels, made up for the test."""
    rows, labels = [], []
    for i in range(600):
        text = prose(i, 60)
        rows.append((i, spoil(text, random.Random(i)) if i % 3 == 0 else text))
        labels.append((i, int(i % 3 == 0)))
    rows += [(9000, None), (9001, ""), (9001, ""), (9002, prose(1, 40_000))]
    frame = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score double")
    return frame, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, label int")


def held_out_accuracy(model, frame, labels):
    part = held_out(3, 1)
    scored = model.score_texts(frame, model.train(frame, labels, "label", ~part))
    assert scored.count() == frame.count() and scored.where("score IS NULL OR score NOT BETWEEN 0 AND 1").count() == 0
    right = (F.col("score") >= 0.7).cast("int") == F.col("label")
    return scored.join(labels, "doc_id").where(part).agg(F.avg(right.cast("int"))).first()[0]


def test_toxicity_on_held_out_documents(spark, prose):
    insults = ["blargh", "snorkface", "wumpus", "gritbag"]  # made up for the test

    def spoil(text, draw):
        words = text.split()
        for _ in range(3):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        return " ".join(words)

    frame, labels = made_up_corpus(spark, prose, spoil)
    assert held_out_accuracy(toxicity, frame, labels) >= 0.97
    assert toxicity.score_texts(frame, toxicity.train(frame, labels.where("false"), "label", F.lit(True))).count() == frame.count()


def test_quality_on_held_out_documents(spark, prose):
    def spoil(text, draw):
        words = text.split()
        return " ".join(words[:5] * 12) if draw.random() < 0.5 else " | ".join(words)

    frame, labels = made_up_corpus(spark, prose, spoil)
    assert held_out_accuracy(subword_quality, frame, labels) >= 0.97
    assert subword_quality.score_texts(frame, subword_quality.fit([])).count() == frame.count()
