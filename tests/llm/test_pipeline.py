"""The corpus pipeline: each stage on what the one before it kept."""

import corpus_pipeline
from pedalstream.llm.tables import written


def test_stages_keep_clean_documents(spark, prose):
    rows = [(i, prose(i, 90), "en", f"s{i % 3}", 0) for i in range(120)]
    rows += [(500, rows[7][1], "en", "s1", 0), (501, "a | b | c | d " * 20, "en", "s1", 0), (502, None, None, None, None), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), name)
        seen[name] = docs
        assert name == "pack_batches" or docs.columns == columns
    assert {r.doc_id for r in seen["language_id"].collect()} >= set(range(120))
    assert {r.doc_id for r in seen["quality_rules"].collect()} == {*range(120), 500}
    assert sorted(r.doc_id for r in seen["near_duplicates"].collect()) == list(range(120))
    mixed = [r.doc_id for r in seen["mix_sources"].collect()]
    assert max(map(mixed.count, mixed)) == 2
    assert sorted({d for r in docs.collect() for d in r.doc_ids}) == sorted(set(mixed))
