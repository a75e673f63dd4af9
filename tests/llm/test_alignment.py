"""Token alignment against the tokenizers run on whole texts and a plain count of links."""

from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pytest

from pedalstream.llm import token_alignment as A
from pedalstream.llm.queries import aligned_tokens
from pedalstream.llm.subwords import ByteLevelVocabulary, PieceVocabulary, portions, read_file, runs

TEXTS = [
    "The cat sat on the mat.",
    "the  cat\tsat \n on    the mat ",
    " starts with a space",
    "ends with spaces   ",
    "line one\nline two\r\n\r\n  indented",
    "Ünïcödé 漢字かな交じり文 😀😀 é ﬁ",
    "<|endoftext|> and <s> are text",
    "a lower block ▁ is no space",
    "!!!!!!!!!!!!!!!!!!!! ==== " + "ab" * 300,
    "\x1c   　x",
    "x",
    " ",
    "\n",
    "",
    None,
]


def plain(text, a, b):
    """(counts, groups, links) from whole-text encodings, offset by offset."""
    if not text:
        return [0] * 3, "", Counter()
    ids = [a.model.encode(" " + text, add_special_tokens=False).ids, b.model.encode(text)]
    names = [[v.bytes[i] for i in own] for v, own in zip((a, b), ids)]
    if any(b"".join(own) != (" " + text).encode() for own in names):
        return [0] * 3, "", Counter()
    ends = [np.cumsum([len(name) for name in own]).tolist() for own in names]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[i for i, end in zip(own, e) if low < end <= high] for own, e in zip(ids, ends)] for low, high in zip([0, *common], common)]
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    return [len(ids[0]), len(ids[1]), len(groups)], sha256(written.encode()).hexdigest(), Counter((i, j) for x, y in groups for i in x for j in y)


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary(read_file("byte_bpe_50k.json")), PieceVocabulary(read_file("piece_bpe_32k.model"))


def test_documents_equal_whole_text_encodings(spark, scratch, vocabularies, prose):
    rows = [*enumerate([*TEXTS, *(prose(i, 60) for i in range(20)), TEXTS[0]])]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, pairs string")
    frame.write.parquet(f"{scratch}/documents.parquet")
    want = {i: plain(text, *vocabularies) for i, text in rows}
    texts_with = Counter(pair for _, _, links in want.values() for pair in links)
    highest = {}
    for (a, _), n in texts_with.items():
        highest[a] = max(n, highest.get(a, 0))
    got = aligned_tokens(spark, scratch).collect()
    assert len(got) == len(rows)
    for r in got:
        counts, digest, links = want[r.doc_id]
        assert ([r.n_a, r.n_b, r.n_groups], r.groups_sha256) == (counts, digest), rows[r.doc_id]
        assert r.n_links == sum(links.values())
        assert r.n_best == sum(n for pair, n in links.items() if texts_with[pair] == highest[pair[0]])
        assert r.count_sum == sum(n * texts_with[pair] for pair, n in links.items())
    assert sum(r.n_a == 0 for r in got) == 3


def test_counts_beyond_the_held_pairs_are_joined(spark, monkeypatch, prose):
    frame = spark.createDataFrame([(i, prose(i % 7, 30 + i)) for i in range(30)], "doc_id long, text string")
    whole = sorted(A.align_tokenizers(frame).collect())
    monkeypatch.setattr(A, "HELD_PAIRS", 40)
    assert sorted(A.align_tokenizers(frame).collect()) == whole
    monkeypatch.setattr(A, "HELD_PAIRS", 0)
    assert sorted(A.align_tokenizers(frame).collect()) == whole
    assert A.align_tokenizers(frame.where("false")).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_merge_path_finds_shared_offsets(seed):
    draw = np.random.default_rng(seed)
    a, b = (np.cumsum(draw.integers(1, 6, draw.integers(0, 400))) for _ in range(2))
    in_a, in_b = A.shared_ends(a, b, piece=int(draw.integers(1, 70)))
    assert in_a.tolist() == np.isin(a, b).tolist() and in_b.tolist() == np.isin(b, a).tolist()


def test_wide_groups_count_distinct_ids():
    a, b = np.array([5, 5, 6, 7]), np.array([1, 2, 2])
    sizes = np.array([3, 1]), np.array([2, 1])
    links = Counter()
    for left, right, owner, times in zip(*A.linked_ids(a, b, *sizes)):
        links[left, right, owner] += times
    wide = np.repeat(a, 50), np.repeat(b, 50)
    more = Counter()
    for left, right, owner, times in zip(*A.linked_ids(*wide, sizes[0] * 50, sizes[1] * 50)):
        more[left, right, owner] += times
    assert more == {key: n * 2500 for key, n in links.items()}


def test_long_texts_go_over_several_portions(vocabularies, prose):
    texts = [None, prose(1, 50), "", prose(2, 7), prose(3, 64)]
    cut = list(portions(map(runs, texts), max_runs=16))
    assert [run for own, _ in cut for run in own] == [run for text in texts if text for run in runs(text)]
    assert sum(ends for _, stretches in cut for _, ends in stretches) == len(texts)
    assert max(len(own) for own, _ in cut) == 16


def test_portions_change_no_result(monkeypatch, prose):
    texts = [*TEXTS, prose(4, 90)]
    files = read_file("byte_bpe_50k.json"), read_file("piece_bpe_32k.model")
    whole = [(counts, digest, *map(list, links)) for counts, digest, *links in A.Aligner(*files).align(texts)]
    monkeypatch.setattr(A, "portions", partial(portions, max_runs=3))
    assert [(counts, digest, *map(list, links)) for counts, digest, *links in A.Aligner(*files).align(texts)] == whole
