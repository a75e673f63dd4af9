"""Merkle manifests: one root digest for a data set, one proof for every row.

Rows are the leaves of one tree per group, in the order of their keys; eight
neighbours make a node of the next level, whose digest is taken over theirs.  The
trees' roots are the leaves of a last tree, which gives the root of the data set.

A tree grows by appending nodes from left to right.  A node that is appended is an
open subtree with an empty witness; when the siblings of a subtree are complete,
their digests extend the witness of every node below it.  Spark appends aligned
blocks of neighbours side by side.  The digests of the blocks are appended in the
same way, and their witnesses extend those of the rows in the block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstream.llm.tables import written

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
# Witness of a node: the siblings' digests before and after it on every level.
WITNESS = ("before", "after")


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the given columns; each is framed by its length, so values cannot run together."""

    def framed(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def folded(digest: Column | str) -> Column:
    """The root that follows from a node's digest and its witness, the columns ``before`` and ``after``."""
    start = F.col(digest) if isinstance(digest, str) else digest
    steps = F.arrays_zip(*WITNESS)
    return F.aggregate(steps, start, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def witness_digest() -> Column:
    """SHA-256 over all sibling digests of a witness, level by level."""
    return F.sha2(F.array_join(F.zip_with(*WITNESS, lambda before, after: F.concat(before, after)), ""), 256)


class Appender:
    """Appends nodes from left to right and keeps the witness of each up to date."""

    def __init__(self, levels: int) -> None:
        self.open: list[list[tuple[str, list[int]]]] = [[] for _ in range(levels)]
        self.before: list[list[str]] = []
        self.after: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.before.append([])
        self.after.append([])
        self._attach(0, digest, [len(self.before) - 1])

    def finish(self) -> None:
        """Close the last run of every level, however short."""
        for level, run in enumerate(self.open):
            if run:
                self._close(level)

    def _attach(self, level: int, digest: str, members: list[int]) -> None:
        if level == len(self.open):
            return
        self.open[level].append((digest, members))
        if len(self.open[level]) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for place, (_, members) in enumerate(run):
            before, after = "".join(digests[:place]), "".join(digests[place + 1 :])
            for member in members:
                self.before[member].append(before)
                self.after[member].append(after)
        self._attach(level + 1, sha256("".join(digests).encode()).hexdigest(), [m for _, members in run for m in members])


def levels_within(nodes: int) -> int:
    """Levels a block of a tree with this many nodes adds: enough for one root, but those of a block at most."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def block_witnesses(nodes: DataFrame) -> DataFrame:
    """Append the nodes (tree, position, size, digest, ...) of every aligned block; adds their witness within it."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        appender = Appender(levels_within(block["size"][0].as_py()))
        for digest in block["digest"].to_pylist():
            appender.append(digest)
        appender.finish()
        for name in WITNESS:
            block = block.append_column(name, pa.array(getattr(appender, name), pa.list_(pa.string())))
        return block.drop_columns("block")

    schema = nodes.schema
    for name in WITNESS:
        schema = schema.add(name, T.ArrayType(T.StringType()))
    return nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block").applyInArrow(run, schema)


def positions(nodes: DataFrame, *order: str) -> DataFrame:
    """Add every node's ``position`` in its tree and the tree's ``size``, in the given order.

    The nodes are sorted into ranges; numbers within a range are shifted by the
    counts of the ranges before it, so no task needs a whole tree.
    """
    keys = ["tree", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id())
    rows = written(rows, "leaves").withColumn("range", F.shiftright("number", 33))
    counts = rows.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("tree", "range", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(shifts, ["tree", "range"]).withColumn("position", F.col("number") + F.col("shift")).drop("range", "number", "shift")


def tree_witnesses(nodes: DataFrame, largest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Witnesses of the nodes within their blocks, those of the blocks' roots, and so on up to the trees' roots."""
    tables = []
    while True:
        tables.append(written(block_witnesses(nodes), "witnesses"))
        roots = tables[-1].where(F.col("position") % BLOCK == 0).select(
            "tree",
            F.floor(F.col("position") / BLOCK).alias("position"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            folded("digest").alias("digest"),
        )
        if largest <= BLOCK:
            return roots, tables
        nodes, largest = roots, -(-largest // BLOCK)


def extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Extend the nodes' witnesses by those of their blocks; carries the columns of ``above`` down."""
    upper = above.withColumnsRenamed({"position": "block", "before": "upper_before", "after": "upper_after"}).drop("size", "digest")
    return (
        nodes.withColumn("block", F.floor(F.col("position") / BLOCK))
        .join(upper, ["tree", "block"])
        .withColumns({name: F.concat(name, f"upper_{name}") for name in WITNESS})
        .drop("block", "upper_before", "upper_after")
    )


def manifest(rows: DataFrame, digest: Column, group: str, key: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and the witness ``before`` / ``after`` of every row.

    ``digest`` is a row's leaf (see :func:`row_digest`), ``group`` the column with
    one tree per value and ``key`` the order within it.  ``keep`` adds columns by
    name, computed from the row.  Groups follow each other bytewise, null first;
    so do keys, and rows that share a key follow by leaf.  An empty table has no
    rows and no root.
    """
    # A group's name in the order of groups: null comes before every text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(F.col(key).alias("key"), *[column.alias(name) for name, column in (keep or {}).items()])
    leaves = positions(rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), kept.alias("kept")), "key", "digest")
    leaves = leaves.drop("key")
    subroots, own = tree_witnesses(leaves, largest_tree(leaves))

    groups = positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    _, above = tree_witnesses(groups, largest_tree(groups))
    top = above.pop()
    while above:
        top = extended(above.pop(), top)
    top = top.select(
        F.col("group").alias("tree"),
        F.lit(0).cast("long").alias("position"),
        *WITNESS,
        F.col("digest").alias("subroot"),
        folded("digest").alias("root"),
    )
    while own:
        top = extended(own.pop(), top)
    return top.select(F.col("kept.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", *WITNESS, *[f"kept.{name}" for name in keep or {}])


def largest_tree(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0
