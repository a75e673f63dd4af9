"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from pedalstream.llm import merkle_manifest as M
from pedalstream.llm.queries import document_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def grow(nodes):
    """The root over the nodes and every node's siblings on the way to it."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for member in owners[i]:
                    proofs[member] += [nodes[j] for j in run if j != i]
        owners = [[m for i in run for m in owners[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows():
    made = [(i * 7 % 2003, f"Text {i}\tÄ", "en" if i % 5 else None, f"s{i % 3}", i) for i in range(2003)]
    made += [(9000 + i, f"text {i}", "de", None, None) for i in range(9)]
    return [*made, (9100, None, "", "s", 0), (9101, "", "é", "", 1), (9102, "no capitals", "zz", "s", 11), (9103, "x\0y", "EN", "s", 3)]


def test_manifest_equals_plain_trees(spark, scratch, rows):
    frame = spark.createDataFrame([(*r, 1, "b") for r in rows], COLUMNS + ", size int, block string")
    frame.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_manifest(spark, scratch).collect()}
    assert len(got) == len(rows)
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [grow([leaf(r) for r in group]) for group in groups]
    root, above = grow([subroot for subroot, _ in trees])
    for group, (subroot, proofs), upper in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            r = got[row[0]]
            assert (r.leaf, r.subroot, r.root) == (leaf(row), subroot, root)
            assert r.proof_sha256 == digest(*proof, *upper)
            changed = crc32(str(row[0]).encode()) % 3 == 0 and (row[1] or "") != (row[1] or "").lower()
            assert r.verified == (r.folded_root == root) == (not changed)


@pytest.mark.parametrize("count", [0, 1, 2, 8, 9, 511, 512, 513])
def test_every_size_of_tree(spark, count):
    frame = spark.range(count).select(F.col("id"), F.lit("g").alias("g"))
    got = M.manifest(frame, M.row_digest("id"), "g", "id").orderBy("id").collect()
    leaves = [digest(f"{len(str(i))}:{i}") for i in range(count)]
    assert [r.leaf for r in got] == leaves
    if count:
        root, proofs = grow(leaves)
        assert {(r.subroot, r.root) for r in got} == {(root, root)}
        assert ["".join(b + a for b, a in zip(r.before, r.after)) for r in got] == ["".join(p) for p in proofs]


def test_repeated_and_null_keys(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (None, "b"), (None, None)], "id long, text string")
    got = M.manifest(frame, M.row_digest("id", "text"), "text", "id").collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert sorted(len(r.before) for r in got) == [1, 2, 2, 2, 2]
