"""Packing and mixing: exact totals, least padding, odd rows."""

from itertools import combinations

import numpy as np
import pytest

from pedalstream.llm.mixing import draw_documents, mix_sources, shard_quotas, target_sizes
from pedalstream.llm.packing import best_boundaries, pack_batches


def padding(counts, bounds):
    return sum(n * (next(b for b in bounds if b >= length) - length) for length, n in enumerate(counts))


@pytest.mark.parametrize("seed", range(5))
def test_boundaries_have_least_padding(seed):
    counts = np.random.default_rng(seed).integers(0, 9, 9)
    counts[-1] += 1
    least = min(padding(counts, (*some, 8)) for some in combinations(range(8), 2))
    assert padding(counts, best_boundaries(counts, 3)) == least


def test_every_token_is_packed_once(spark, prose):
    texts = [prose(i, words) for i, words in enumerate([1, 5, 5, 40, 99, 100, 101, 250] * 6)]
    rows = [*enumerate(texts), (3, texts[3]), (900, None), (901, ""), (None, "a b c")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = pack_batches(frame, max_length=100, batch_tokens=400, buckets=4, group_rows=7).collect()
    packed = sorted((-1 if d is None else d, s, n) for r in got for d, s, n in zip(r.doc_ids, r.starts, r.lengths))
    want = []
    for doc_id, text in rows:
        size = len((text or "").split())
        want += [(-1 if doc_id is None else doc_id, s, min(100, size - s)) for s in range(0, max(size, 1), 100)]
    assert packed == sorted(want)
    assert all(r.n_sequences * max(r.padded_length, 1) <= 400 and r.n_tokens == sum(r.lengths) for r in got)
    for bound in {r.padded_length for r in got}:
        sizes = sorted(r.n_sequences for r in got if r.padded_length == bound)
        assert len(set(sizes[1:])) <= 1, "all batches of a bucket but one are full"
    assert pack_batches(frame.where("false")).count() == 0


def test_targets_stop_at_the_limit():
    assert target_sizes([100, 100, 100], [3, 1, 2], 450, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert target_sizes([10, 1000], [3, 1], 1515, 2) == [20, 1495]
    assert target_sizes([0, 10], [3, 1], 15, 2) == [0, 15]
    assert target_sizes([], [], 0, 2) == []


def test_shards_share_blocks_exactly():
    quotas = shard_quotas([1000, 0, 30, 7], 9, seed=1)
    assert quotas.sum(axis=0).tolist() == [1000, 0, 30, 7]
    assert np.ptp(quotas.sum(axis=1)) <= 1


def test_mix_reaches_targets(spark, prose):
    rows = [(i, prose(i, 20 + i % 90), f"s{i % 4}" if i % 4 else None) for i in range(300)]
    rows += [(1000, None, "s1"), (1001, "", "empty"), (5, rows[5][1], rows[5][2])]
    frame = spark.createDataFrame([(*r, "de", 0) for r in rows], "doc_id long, text string, source string, size string, n_chars long")
    options = dict(block_words=500, shard_words=4000)
    mix = mix_sources(frame, **options)
    got = mix.collect()
    assert len(got) == len(rows)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.taken <= 2 * r.size and r.size == len((dict((a, b) for a, b, _ in rows)[r.doc_id] or "").split()) for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(frame, **options).collect()))

    drawn = draw_documents(frame, mix).collect()
    unique = {(r.doc_id, r.text_hash): r.taken for r in got}
    once = {row[0]: row[1] or "" for row in rows}
    # The repeated row draws for each of its two rows in the input.
    assert sum(len(r.text.split()) for r in drawn) == sum(unique.values()) + unique[next(k for k in unique if k[0] == 5)]
    assert all(once[r.doc_id].startswith(r.text) and r.n_chars == len(r.text) for r in drawn)
    assert mix_sources(frame.where("false")).count() == 0


def test_whole_documents_come_near_the_targets(spark, prose):
    frame = spark.createDataFrame([(i, prose(i, 20 + i % 90), f"s{i % 3}") for i in range(200)], "doc_id long, text string, source string")
    got = mix_sources(frame, block_words=500, shard_words=4000, whole=True).collect()
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
