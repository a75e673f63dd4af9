"""Packing of documents into training batches with little padding.

Sequences of one batch are padded to a common length.  The lengths that batches
are padded to are chosen by dynamic programming over the histogram of all
sequence lengths, which finds the boundaries with the least padding possible
for their number.  Inside each length bucket, batches are filled up to a budget
of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstream.llm.tables import written
from pedalstream.llm.text import WORD_PATTERN


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket upper bounds that minimise the padding of ``counts[length]`` sequences.

    Exact: ``cost[j]`` is the least padding of all sequences up to length ``j``
    with the buckets so far, and one more bucket extends every such prefix.
    """
    top = len(counts) - 1
    lengths = np.arange(top + 1)
    n = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    # cost[j + 1]: all lengths 0..j are covered and j is the last boundary.
    cost = np.concatenate([[0.0], lengths * n[1:] - tokens[1:]])
    choices = []
    for _ in range(buckets - 1):
        step, choice = cost.copy(), np.zeros(top + 2, dtype=np.int64)
        for j in range(top + 1):
            padding = cost[: j + 1] + j * (n[j + 1] - n[: j + 1]) - (tokens[j + 1] - tokens[: j + 1])
            choice[j + 1] = np.argmin(padding)
            step[j + 1] = padding[choice[j + 1]]
        choices.append(choice)
        cost = step
    bounds, end = [], top + 1
    for choice in reversed(choices):
        bounds.append(end - 1)
        end = int(choice[end])
        if end == 0:
            break
    if end:
        bounds.append(end - 1)
    return sorted(set(bounds))


def by_bucket(bounds: list[int], values: list[int], length: str = "length") -> Column:
    """The value of the first bucket whose upper bound is not below ``length``."""
    found = F.lit(values[-1])
    for bound, value in reversed(list(zip(bounds[:-1], values[:-1]))):
        found = F.when(F.col(length) <= bound, F.lit(value)).otherwise(found)
    return found


def pack_batches(
    documents: DataFrame,
    n_tokens: Column | None = None,
    max_length: int = 2048,
    batch_tokens: int = 65_536,
    buckets: int = 16,
    group_rows: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per batch: ``batch_id`` (by ``padded_length``), and the sequences in it.

    ``n_tokens`` is a document's length, by default its number of
    white-space-separated words.  Documents longer than ``max_length`` are cut
    into sequences of that length and a rest, so the histogram has at most
    ``max_length + 1`` entries.  Sequence ``i`` of a batch is ``lengths[i]``
    tokens of document ``doc_ids[i]`` from token ``starts[i]`` on.  Every token
    is in exactly one batch; a document without tokens (null or empty text) is a
    sequence of length 0; repeated rows are packed each.

    Sequences are numbered inside groups of about ``group_rows`` rows, so a
    bucket that holds most rows is spread over many tasks.
    """
    if n_tokens is None:
        n_tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD_PATTERN))
    sized = documents.select(F.col(id_col).alias("doc_id"), n_tokens.cast("long").alias("n"))
    last = F.greatest(F.col("n") - 1, F.lit(0))
    sequences = written(
        sized.select("doc_id", "n", F.explode(F.sequence(F.lit(0), last, F.lit(max_length))).alias("start")).select(
            "doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(max_length)).alias("length")
        ),
        "sequences",
    )

    counts = np.zeros(max_length + 1, dtype=np.int64)
    for length, count in sequences.groupBy("length").count().collect():
        counts[length] = count
    counts = np.trim_zeros(counts, "b") if counts.any() else counts[:1]
    bounds = best_boundaries(counts, buckets)
    rows = [int(part.sum()) for part in np.split(counts, [b + 1 for b in bounds[:-1]])]
    room = [max(1, batch_tokens // max(1, b)) for b in bounds]

    bucket = ["padded_length", "group"]
    groups = by_bucket(bounds, [1 + n // group_rows for n in rows])
    placed = sequences.withColumns(
        {
            "padded_length": by_bucket(bounds, bounds),
            "room": by_bucket(bounds, room),
            "group": F.pmod(F.xxhash64("doc_id", "start"), groups),
        }
    )
    before = Window.partitionBy("padded_length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*bucket).count().select(*bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy(*bucket).orderBy("doc_id", "start", "length"))
    sequence = F.struct("doc_id", "start", "length")
    return (
        placed.withColumn("number", number)
        .join(offsets, bucket)
        .withColumn("batch_id", F.expr("(offset + number - 1) div room"))
        .groupBy("padded_length", "batch_id")
        .agg(F.array_sort(F.collect_list(sequence)).alias("s"))
        .select(
            "padded_length",
            "batch_id",
            F.size("s").alias("n_sequences"),
            F.aggregate("s", F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("n_tokens"),
            F.col("s.doc_id").alias("doc_ids"),
            F.col("s.start").alias("starts"),
            F.col("s.length").alias("lengths"),
        )
    )
