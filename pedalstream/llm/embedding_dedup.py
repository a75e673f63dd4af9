"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots).  Close vectors
see the pivots in nearly the same order, so they share most of their nearest
ones.  The inverted lists are kept per set of three pivots: two vectors meet in a
list exactly when their shared-pivot count is three or more.  Vectors that meet
are compared by cosine in double precision.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.components import connected_components
from pedalstream.llm.groups import block_pairs, local_roots, steps
from pedalstream.llm.tables import written

SHARED = 3
# Pivot numbers take this many bits of a key.
PIVOT_BITS = 10


def choose_pivots(sample: np.ndarray, count: int, apart: float = 0.5) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample with pairwise cosines below ``apart``.

    Pivots inside one dense cluster would stand in random order for its members.
    """
    chosen = np.empty((0, sample.shape[1]))
    for vector in sample:
        if len(chosen) == count:
            break
        if not len(chosen) or (chosen @ vector).max() < apart:
            chosen = np.vstack([chosen, vector])
    return chosen


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that neither tiny nor huge components leave the range of squares.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def described_by(pivots: int) -> int:
    """How many of its nearest pivots describe a vector: 6 up to 64 pivots, 7 up to 256, 8 up to 1,024.

    The more pivots there are, the closer they stand and the more of the nearest
    ones differ between two similar vectors, so more of them are looked at.
    """
    return max(6, math.ceil(3 + math.log2(max(1, pivots)) / 2))


def nearest_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add the nearest pivots of each vector, as ascending numbers, and its posting ``keys``.

    A key is made of the label and three pivots, or as many as there are.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                matrix = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                points = shared.value.get(size, np.empty((0, size)))
                order = np.argsort(-(unit(matrix) @ points.T), axis=1, kind="stable")[:, : described_by(len(points))]
                order = np.sort(order, axis=1).astype(np.int64)
                width = min(SHARED, order.shape[1])
                sets = list(combinations(range(order.shape[1]), width))
                keys = np.zeros((len(rows), len(sets)), np.int64)
                for column, places in enumerate(sets):
                    for place in places:
                        keys[:, column] = keys[:, column] << PIVOT_BITS | order[:, place]
                keys |= labels[rows, None].astype(np.int64) << 32
                columns = [pa.array(ids[rows]), lists.take(pa.array(rows))]
                for values in (order, keys):
                    ends = pa.array(np.arange(len(rows) + 1) * values.shape[1], pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(values.ravel())))
                columns.append(batch.column("copies").take(pa.array(rows)))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "pivots", "keys", "copies"])

    return vectors.select("id", "label", "vector", "copies").mapInArrow(
        run, "id long, vector array<double>, pivots array<long>, keys array<long>, copies long"
    )


def pair_up(group: pa.Table, least: float) -> pa.RecordBatch:
    """``id``, weighted ``links`` and the member it is linked ``to``, of linked members.

    Two vectors may meet in several lists.  The pair counts in the list of its
    first three shared pivots: there, the two share no other pivot that comes
    before the list's last one.
    """
    vectors = unit(np.stack(group.column("vector").to_numpy()))
    pivots = np.stack(group.column("pivots").to_numpy())
    width = min(SHARED, pivots.shape[1])
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if group.column("low")[0] != group.column("high")[0]:
        side = group.column("side").to_numpy()
        linked &= side[:, None] != side[None, :]
    first = linked.copy()
    if linked.any() and width:
        key = group.column("key")[0].as_py()
        own = [key >> PIVOT_BITS * place & ((1 << PIVOT_BITS) - 1) for place in range(width)]
        earlier = (pivots < own[0]) & ~np.isin(pivots, own)
        for place in np.flatnonzero(earlier.any(axis=0)):
            for other in range(pivots.shape[1]):
                first &= ~(earlier[:, place, None] & (pivots[:, place, None] == pivots[None, :, other]))
    ids, some = group.column("id").to_numpy(), linked.any(axis=1)
    links = first @ group.column("copies").to_numpy()
    columns = [pa.array(ids[some]), pa.array(ids[local_roots(linked)][some]), pa.array(links[some])]
    return pa.RecordBatch.from_arrays(columns, names=["id", "to", "links"])


def compare(batches, least: float):
    """Compare the members of every step that have equally many dimensions."""
    for group in steps(batches):
        sizes = pc.list_value_length(group.column("vector"))
        for size in pc.unique(sizes):
            found = pair_up(group.filter(pc.equal(sizes, size)), least)
            if found.num_rows:
                yield found


def link_vectors(
    vectors: DataFrame, least: float = 0.93, density: float = 6.0, sample: int = 4096, block: int = 1024
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of (``vec_id``, ``embedding``, ``label``).

    Links join vectors of equal label, equal number of dimensions and a cosine of
    at least ``least``; ``n_links`` counts the other rows linked directly and
    ``component_id`` is the smallest ``vec_id`` reachable through links.  Rows with
    a null id, label, vector or component, a component that is not finite, or a
    vector of zeros link with nothing.  Equal vectors are compared once, for all
    their rows.  Pivots are fitted on ``sample`` vectors; all vectors are indexed.
    There are ``density`` times the cube root of the vectors' number of pivots, as
    many as a key can name at most, so that lists of three stay short as the table
    grows.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    content = [F.xxhash64("label", "vector").alias("hash1"), F.xxhash64(F.lit(7), "vector", "label").alias("hash2")]
    usable_rows = rows.where("usable").select("vec_id", "label", "vector", *content)
    distinct = usable_rows.groupBy("hash1", "hash2").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = written(distinct, "distinct-vectors")
    same = ["hash1", "hash2"]
    kept = usable_rows.join(distinct, same).where("vec_id = id").dropDuplicates(same)

    found = usable_rows.orderBy("hash1", "hash2").select(F.col("vector")).limit(sample).toArrow().column("vector").combine_chunks()
    by_size: dict[int, list[np.ndarray]] = {}
    for one in found:
        by_size.setdefault(len(one), []).append(one.values.to_numpy())
    pivots = min(1 << PIVOT_BITS, 1 + round(density * distinct.count() ** (1 / 3)))
    points = {size: choose_pivots(unit(np.stack(some)), pivots) for size, some in by_size.items()}

    index = written(nearest_pivots(kept, points), "pivot-index")
    postings = index.select("id", F.explode("keys").alias("key"))
    compared = (
        block_pairs(postings, block)
        .join(index.drop("keys"), "id")
        .select("key", "low", "high", "side", "id", "vector", "pivots", "copies")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(lambda batches: compare(batches, least), "id long, to long, links long")
    )
    links = written(compared, "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, "id", "left").join(components, "id", "left")
    hashes = [F.when(F.col("usable"), column).alias(name) for column, name in zip(content, same)]
    return rows.select("vec_id", *hashes).join(groups, same, "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "id", "vec_id"), F.lit(True)).alias("kept"),
    )
