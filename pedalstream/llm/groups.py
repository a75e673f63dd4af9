"""Comparing the members of candidate groups, however large a group is.

Candidate groups come from an index: rows (``key``, ``id``).  A group is dealt
into blocks of bounded size, and every pair of blocks is compared by one task
step, so no task holds a whole group and no pair of rows is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_groups(postings: DataFrame) -> DataFrame:
    """``key`` and number of ``members`` of the groups with two members or more.

    Of several groups with the same members, only the one with the smallest key
    is returned.  ``postings`` hold an id at most once per key.
    """
    marks = [F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(20,0)")).alias(f"mark{seed}") for seed in (1, 2)]
    groups = postings.groupBy("key").agg(F.count("*").alias("members"), *marks).where("members > 1")
    return groups.groupBy("members", "mark1", "mark2").agg(F.min("key").alias("key")).select("key", "members")


def block_pairs(postings: DataFrame, block: int) -> DataFrame:
    """Rows (``key``, ``low``, ``high``, ``side``, ``id``): who is compared with whom.

    Every group is dealt into blocks of about ``block`` members.  The step
    (``key``, ``low``, ``high``) compares the members of side 0 with those of
    side 1; where ``low`` equals ``high`` there is one side, compared with itself.
    """
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("id", F.lit(3)), "blocks")
    return (
        postings.join(shared_groups(postings), "key")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("key", "id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "key",
            F.least("own", "other").cast("int").alias("low"),
            F.greatest("own", "other").cast("int").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "id",
        )
    )


def steps(batches: Iterator[pa.RecordBatch], keys: int = 3) -> Iterator[pa.Table]:
    """The rows of every step, from batches sorted by their first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if held and any(held[-1].column(i)[-1].as_py() != columns[i][0] for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for end in changes.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member that each member reaches."""
    root = np.arange(len(linked))
    while True:
        nearest = np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked))
        better = np.minimum(root, nearest)
        better = better[better]
        if (better == root).all():
            return root
        root = better
