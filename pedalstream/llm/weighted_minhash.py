"""Near-duplicate documents by weighted MinHash.

A document is the set of its runs of five words, each weighted by how often the
document has it and how few documents do.  Improved consistent weighted sampling
draws from such a set so that two documents draw the same with a probability of
their weighted Jaccard similarity (shared weight over total weight).  Documents
that agree in a whole band of samples are compared exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.components import connected_components
from pedalstream.llm.groups import block_pairs, local_roots, steps
from pedalstream.llm.hashing import byte_table, hash_words, mixed, text_bytes, word_windows
from pedalstream.llm.tables import written
from pedalstream.llm.text import slices

SHINGLE = 5
NAME_BITS = 40
# Document frequencies are counted in this many buckets, whatever the size of the corpus.
FREQUENCY_BITS = 20
# Rarity enters with a small power.  Text that many documents share counts for less, but
# a large group of near copies, whose common text is frequent by itself, stays together.
RARITY_POWER = 0.1


class Shingles(NamedTuple):
    """Distinct shingles of a slice of texts with their counts; ``bounds`` per text."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def shingles(texts: pa.Array) -> Shingles:
    words, ends, _ = hash_words(*text_bytes(texts), byte_table(letters_only=False))
    windows, bounds = word_windows(words, ends, SHINGLE)
    # The text's number takes the high bits, so one sort orders shingles within each text.
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.sort(owner << np.uint64(NAME_BITS) | windows >> np.uint64(64 - NAME_BITS))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    return Shingles(keys[first] & np.uint64((1 << NAME_BITS) - 1), counts, np.searchsorted(first, bounds))


def buckets(found: Shingles) -> np.ndarray:
    return (found.hashes & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)


def document_frequencies(documents: DataFrame, part: int = 1 << 12) -> np.ndarray:
    """How many documents have a shingle of each bucket, counted over all documents.

    Each task counts into one array, which it passes on in parts of ``part``
    buckets; one task adds up the same part of all arrays, one after the other.
    """
    schema = "part long, n binary"

    def packed(number: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([counts.tobytes()], pa.binary())], names=["part", "n"])

    def count(batches):
        total = np.zeros((1 << FREQUENCY_BITS) // part * part, np.int64)
        for batch in slices(batches, "text", 1 << 20):
            total += np.bincount(buckets(shingles(batch.column("text"))), minlength=len(total))
        for number, counts in enumerate(total.reshape(-1, part)):
            if counts.any():
                yield packed(number, counts)

    def add(batches):
        number, total = None, np.zeros(part, np.int64)
        for batch in batches:
            for other, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if other != number:
                    if number is not None:
                        yield packed(number, total)
                    number, total = other, np.zeros(part, np.int64)
                total += np.frombuffer(counts, np.int64)
        if number is not None:
            yield packed(number, total)

    counted = documents.select("text").mapInArrow(count, schema)
    frequencies = np.zeros((1 << FREQUENCY_BITS) // part * part, np.int64).reshape(-1, part)
    for number, counts in counted.repartition("part").sortWithinPartitions("part").mapInArrow(add, schema).collect():
        frequencies[number] = np.frombuffer(counts, np.int64)
    return frequencies.ravel()


def rarities(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Damped inverse document frequency of every bucket."""
    return (np.log1p(max(1, documents) / np.maximum(frequencies, 1)) ** RARITY_POWER).astype(np.float32)


def weights(found: Shingles, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(found.counts)).astype(np.float32) * rarity[buckets(found)]


def gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 at 2**16 evenly spaced levels."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def samples(found: Shingles, weight: np.ndarray, size: int) -> np.ndarray:
    """``size`` consistent weighted samples of every text with shingles, one row each.

    The smallest value over a text's shingles names the shingle and the weight
    level drawn, as it is computed from nothing else.
    """
    gamma = gamma_table()
    log_gamma = np.log(gamma)
    starts = found.bounds[:-1][np.diff(found.bounds) > 0]
    out = np.empty((len(starts), size), np.float32)
    log_weight = np.log(weight)
    low = np.uint64(0xFFFF)
    for number in range(size):
        bits = mixed(found.hashes + np.uint64((number + 1) << NAME_BITS))
        r = gamma[bits & low]
        shift = ((bits >> np.uint64(32)) & low).astype(np.float32) * np.float32(1 / (1 << 16))
        level = np.floor(log_weight / r + shift)
        value = log_gamma[(bits >> np.uint64(16)) & low] - r * (level - shift) - r
        out[:, number] = np.minimum.reduceat(value, starts)
    return out


def signatures(documents: DataFrame, rarity: np.ndarray, bands: int, rows: int) -> DataFrame:
    """``id``, ``content`` (equal for equal shingle counts) and the ``bands`` of every text with a word."""
    shared = documents.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            found = shingles(batch.column("text"))
            some = np.flatnonzero(np.diff(found.bounds))
            if not len(some):
                continue
            drawn = samples(found, weights(found, shared.value), bands * rows).view(np.uint32).astype(np.uint64)
            keys = np.zeros((len(some), bands), np.uint64)
            for row in range(rows):
                keys = mixed(keys + drawn[:, row::rows] + np.uint64(1))
            keys = mixed(keys + np.arange(1, bands + 1, dtype=np.uint64))
            counts = found.counts.astype(np.uint64)
            content = [np.add.reduceat(mixed(mixed(found.hashes + np.uint64(salt << NAME_BITS)) + counts), found.bounds[some]) for salt in (1, 2)]
            ends = pa.array(np.arange(len(some) + 1) * bands, pa.int32())
            columns = [
                batch.column("id").take(pa.array(some)),
                *(pa.array(values.view(np.int64)) for values in content),
                pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "content1", "content2", "bands"])

    return documents.mapInArrow(run, "id long, content1 long, content2 long, bands array<long>")


def similarities(parts: list[tuple[np.ndarray, np.ndarray]], piece: int = 1 << 12) -> np.ndarray:
    """Weighted Jaccard similarity of all pairs of weighted shingle sets."""
    names = np.concatenate([hashes for hashes, _ in parts])
    owner = np.repeat(np.arange(len(parts)), [len(hashes) for hashes, _ in parts])
    weight = np.concatenate([weight for _, weight in parts])
    total = np.array([weight.sum(dtype=np.float64) for _, weight in parts])
    _, column, count = np.unique(names, return_inverse=True, return_counts=True)
    # A shingle of one text alone adds to no intersection.
    seat = np.cumsum(count > 1) - 1
    common = count[column] > 1
    owner, column, weight = owner[common], seat[column[common]], weight[common]
    shared = np.zeros((len(parts), len(parts)))
    order = np.argsort(column, kind="stable")
    owner, column, weight = owner[order], column[order], weight[order]
    width = int(column[-1]) + 1 if len(column) else 0
    cuts = np.searchsorted(column, np.arange(0, width + piece, piece))
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        table = np.zeros((len(parts), min(piece, width - number * piece)), np.float32)
        table[owner[low:high], column[low:high] - number * piece] = weight[low:high]
        for i in range(len(parts)):
            shared[i, i:] += np.minimum(table[i], table[i:]).sum(axis=1, dtype=np.float64)
    shared = np.maximum(shared, shared.T)
    return shared / np.maximum(total[:, None] + total[None, :] - shared, 1e-12)


def compare(batches, rarity: np.ndarray, least: float):
    """Per step, the members with a similar one, and the member that each is linked to."""
    for group in steps(batches):
        group = group.combine_chunks()
        parts = []
        for batch in slices(group.to_batches(), "text", 1 << 20):
            found = shingles(batch.column("text"))
            weight = weights(found, rarity)
            parts += [(found.hashes[a:b], weight[a:b]) for a, b in zip(found.bounds, found.bounds[1:])]
        linked = similarities(parts) >= least
        np.fill_diagonal(linked, False)
        if group.column("low")[0] != group.column("high")[0]:
            side = group.column("side").to_numpy()
            linked &= side[:, None] != side[None, :]
        some = linked.any(axis=1)
        if some.any():
            ids = group.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[local_roots(linked)][some])], names=["id", "to"])


def duplicate_classes(
    documents: DataFrame, least: float = 0.8, bands: int = 10, rows: int = 4, block: int = 256
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` for every row of (``doc_id``, ``text``).

    A class joins documents linked directly or through others by a weighted
    Jaccard similarity of at least ``least``; ``class_id`` is its smallest
    ``doc_id``, which is the one document kept.  Copies of a text are compared
    once.  Texts without a word and rows with a null id are classes of their own.
    Rows that repeat an id share its class; :func:`drop_duplicates` tells them apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    rarity = rarities(document_frequencies(texts), texts.count())
    signed = written(signatures(texts.where("id IS NOT NULL"), rarity, bands, rows), "signatures")

    same = ["content1", "content2"]
    classes = signed.groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("first"))
    classes = written(classes.select(*same, F.col("first.id").alias("first"), F.col("first.bands").alias("bands")), "texts")
    postings = classes.select(F.col("first").alias("id"), F.explode("bands").alias("key")).distinct()

    shared = documents.sparkSession.sparkContext.broadcast(rarity)
    candidates = written(block_pairs(postings, block), "candidates")
    # Candidates are a share of all documents, so their texts are fetched by merging at every size.
    compared = (
        candidates.join(texts.hint("merge"), "id")
        .select("key", "low", "high", "side", "id", "text")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
        .mapInArrow(lambda batches: compare(batches, shared.value, least), "id long, to long")
    )
    components = connected_components(compared.toDF("a", "b"))
    members = signed.select("id", *same).join(classes.select(*same, "first"), same)
    members = members.join(components.toDF("first", "component"), "first", "left")
    found = members.groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("class_id"))
    return (
        documents.select(F.col("doc_id").cast("long").alias("id"))
        .join(found, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
    )


def drop_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents without all but one of each class of near duplicates.

    Rows that share an id, or have none, are compared by their texts like all
    others; of rows equal in id and text one stays.  The keys to drop are written
    first, as the known size of a table decides whether the texts need to be shuffled.
    """
    ids = documents.groupBy(F.col("doc_id").alias("repeated")).agg(F.count("*").alias("rows"), F.min(F.xxhash64("text")).alias("first"))
    repeated = written(ids.where("rows > 1 OR repeated IS NULL").select("repeated", "first", F.lit(True).alias("again")), "repeated")
    row = F.struct(*documents.columns).alias("row")
    rows = documents.select(row).join(repeated, F.col("row.doc_id").eqNullSafe(F.col("repeated")), "left")
    # One text keeps the id; the others, and rows without one, take numbers above all ids, as a class keeps its smallest.
    number = F.shiftrightunsigned(F.xxhash64("row.doc_id", "row.text"), 2) + F.lit(1 << 62)
    other = F.col("again") & (F.col("repeated").isNull() | (F.xxhash64("row.text") != F.col("first")))
    rows = rows.select("row", "again", F.when(other, number).otherwise(F.col("row.doc_id")).cast("long").alias("key"))
    classes = duplicate_classes(rows.select(F.col("key").alias("doc_id"), "row.text"), **options)
    dropped = written(classes.where("NOT kept").select(F.col("doc_id").alias("key")).distinct(), "dropped")
    once = rows.where("again").dropDuplicates(["key"])
    return rows.where("again IS NULL").unionByName(once).join(dropped, "key", "left_anti").select("row.*")
