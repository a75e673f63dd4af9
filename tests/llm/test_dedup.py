"""Near duplicates of texts and vectors against comparing all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from pedalstream.llm.components import connected_components
from pedalstream.llm.embedding_dedup import link_vectors
from pedalstream.llm.weighted_minhash import drop_duplicates, duplicate_classes


def classes_of(ids, linked):
    """Smallest id reachable from each, by following links."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    links = [*chain, *star, (5, 5), (229, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    ids = {i for link in links for i in link} - {5}
    assert {r.id: r.component for r in got} == classes_of(ids, [(a, b) for a, b in links if a != b])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def weighted_jaccard(texts):
    """Similarity of all pairs by the definition, with counts and rarities of whole shingles."""
    sets = []
    for text in texts:
        words = text.split()
        sets.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    spread = Counter(shingle for s in sets for shingle in s)
    weigh = lambda s, x: (1 + math.log(s[x])) * math.log1p(len(texts) / spread[x]) ** 0.1 if x in s else 0.0
    return {
        (a, b): sum(min(weigh(sets[a], x), weigh(sets[b], x)) for x in sets[a])
        / sum(max(weigh(sets[a], x), weigh(sets[b], x)) for x in sets[a].keys() | sets[b].keys())
        for b in range(len(sets))
        for a in range(b)
    }


def test_text_classes_match_all_pairs(spark, prose):
    draw, texts = random.Random(4), []
    for base in range(12):
        words = prose(base).split()
        texts.append(" ".join(words))
        for edits in range(1, 12 if base == 0 else 4):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    found = weighted_jaccard(texts)
    linked = [pair for pair, similarity in found.items() if similarity >= 0.8]
    # Blocks of two members, so that groups are compared block by block.  More bands leave nothing to chance.
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = duplicate_classes(frame, bands=40, block=2).collect()
    assert {r.doc_id: r.class_id for r in got} == classes_of(range(len(texts)), linked)
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_odd_texts(spark, prose):
    same = prose(1)
    rows = [(1, None), (2, ""), (3, " \n"), (4, same), (4, same), (9, same), (None, same), (6, "one"), (7, "one"), (8, prose(2, 30_000))]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, id string, count int")
    got = sorted((r.doc_id or 0, r.class_id or 0) for r in duplicate_classes(frame).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (6, 6), (7, 6), (8, 8), (9, 4)]
    left = drop_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [1, 2, 3, 4, 6, 8]
    assert duplicate_classes(frame.where("false")).count() == 0


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(0)
    rows = []
    for centre in draw.normal(size=(40, 16)):
        for spread in draw.uniform(0, 0.45, 8):
            rows.append((len(rows), (centre + spread * draw.normal(size=16)).tolist(), int(draw.integers(0, 3))))
    rows += [(1000 + i, rows[0][1], rows[0][2]) for i in range(5)] + [(2000, rows[0][1][:8], rows[0][2])]
    odd = [(3000, None, 1), (3001, [0.0] * 16, 1), (3002, [float("nan")] * 16, 1), (3003, rows[0][1], None), (3004, [None] * 16, 1), (3005, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(frame, block=4).collect()}
    assert len(got) == len(rows) + len(odd)

    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in rows]
    near = lambda a, b: rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93
    linked = {(rows[a][0], rows[b][0]) for b in range(len(rows)) for a in range(b) if near(a, b)}
    truth = Counter(i for link in linked for i in link)
    found = sum(r.n_links for r in got.values())
    assert all(got[i].n_links <= truth[i] for i, _, _ in rows)
    assert found >= 0.95 * sum(truth.values()) > 0
    assert got[1000].component_id == 0 and not got[1000].kept
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in [*odd, rows[-1]])
    assert link_vectors(frame.where("false")).count() == 0


@pytest.mark.parametrize("pivots", [600, 1024])
def test_links_at_the_threshold_are_found_with_many_pivots(spark, pivots):
    draw, pairs = np.random.default_rng(1), 1500
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    first = unit(draw.normal(size=(pairs, 64)))
    aside = draw.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    second = 0.9301 * first + math.sqrt(1 - 0.9301**2) * aside
    rows = [(i, vector, 0) for i, vector in enumerate(np.vstack([first, second]).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = link_vectors(frame, density=pivots / len(rows) ** (1 / 3)).where("n_links > 0").count()
    assert got >= 0.97 * len(rows)


def test_rows_are_told_apart_by_id_and_text(spark, prose):
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(2)), (None, prose(3)), (None, prose(4)), (None, prose(4)), (7, prose(3)), (8, None), (8, "")]
    frame = spark.createDataFrame([(*row, 0, "k") for row in rows], "doc_id long, text string, row int, key string")
    got = drop_duplicates(frame)
    assert got.columns == frame.columns
    want = [(1, prose(1)), (1, prose(2)), (None, prose(4)), (7, prose(3)), (8, None), (8, "")]
    assert sorted(map(str, got.select("doc_id", "text").collect())) == sorted(str(Row(doc_id=i, text=t)) for i, t in want)
