"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text at byte offsets.  Where both cut, a group of tokens ends;
every token of one tokenizer in a group is linked with every token of the other.

The two lists of offsets are merged along a path: binary searches on its diagonals
divide it into pieces of equal work, whatever the tokens' lengths, and all pieces
advance at the same time.  Each piece reports the offsets that both lists hold; a
running count over the pieces then numbers the groups, also those that lie across
pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.frequent import Frequent, most_frequent
from pedalstream.llm.subwords import ByteLevelVocabulary, Encoder, PieceVocabulary, gathered, portions, read_file, runs
from pedalstream.llm.tables import written
from pedalstream.llm.text import slices

PIECE = 64
# Links of a group beyond this number are counted by distinct ids instead of one by one.
WIDE_GROUP = 4096
# Pairs of ids whose counts every task holds; all others are joined.
HELD_PAIRS = 1 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """For two rising lists of offsets: which members of each are also in the other."""
    in_a, in_b = np.zeros(len(a) + 1, bool), np.zeros(len(b) + 1, bool)
    last = np.iinfo(np.int64).max
    a, b = np.append(a, last), np.append(b, last)
    diagonals = np.arange(0, len(a) + len(b) - 2, piece)
    low, high = np.maximum(diagonals - len(b) + 1, 0), np.minimum(diagonals, len(a) - 1)
    while (low < high).any():
        # Fewest members of ``a`` among the first merged ones, as equal offsets take ``a`` first.
        middle = (low + high) // 2
        more = (low < high) & (a[middle] <= b[np.maximum(diagonals - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, middle)
    i, j = low, diagonals - low
    for _ in range(piece):
        left, right = a[i], b[j]
        both = (left == right) & (left < last)
        in_a[i[both]] = in_b[j[both]] = True
        first = (left <= right) & (left < last)
        i, j = i + first, np.minimum(j + ~first, len(b) - 1)
    return in_a[:-1], in_b[:-1]


class DecimalText:
    """Writes ids in decimal, each with one more character after it."""

    def __init__(self, ids: int) -> None:
        names = [str(i).encode() for i in range(ids)]
        self.width = len(names[-1]) + 1
        self.lengths = np.array([len(name) for name in names])
        self.digits = np.array([list(name.ljust(self.width, b"\0")) for name in names], np.uint8)

    def write(self, ids: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The characters, and how many belong to each id."""
        lengths = self.lengths[ids]
        text = self.digits[ids]
        text[np.arange(len(ids)), lengths] = marks
        return text[np.arange(self.width) <= lengths[:, None]], lengths + 1


def linked_ids(a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of A, ids of B, number of links) of every group; ``a_counts`` and ``b_counts`` are the groups' sizes."""
    a_first, b_first = np.cumsum(a_counts) - a_counts, np.cumsum(b_counts) - b_counts
    wide = a_counts * b_counts > WIDE_GROUP
    partners = np.repeat(np.where(wide, 0, b_counts), a_counts)
    ends = np.cumsum(partners)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.repeat(b_first, a_counts) - ends + partners, partners)
    left, right, owner = np.repeat(a, partners), b[place], np.repeat(np.repeat(np.arange(len(a_counts)), a_counts), partners)
    groups, times = [(left, right, owner)], [np.ones(len(left), np.int64)]
    for g in np.flatnonzero(wide):
        own_a, n_a = np.unique(a[a_first[g] : a_first[g] + a_counts[g]], return_counts=True)
        own_b, n_b = np.unique(b[b_first[g] : b_first[g] + b_counts[g]], return_counts=True)
        groups.append((np.repeat(own_a, len(own_b)), np.tile(own_b, len(own_a)), np.full(len(own_a) * len(own_b), g)))
        times.append(np.outer(n_a, n_b).ravel())
    left, right, owner = (np.concatenate(part) for part in zip(*groups))
    return left, right, owner, np.concatenate(times)


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order with the sums of their times."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


class Aligner:
    """Aligns texts within one task."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        self.a, self.b = ByteLevelVocabulary(a_file), PieceVocabulary(b_file)
        self.encoder = Encoder(self.a, self.b)
        self.lengths = [np.array([len(name) for name in v.bytes]) for v in (self.a, self.b)]
        self.decimal = DecimalText(max(len(self.a.bytes), len(self.b.bytes)))

    def align(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """(counts, digest of the groups, linked pairs of ids, their links) of every text."""
        counts, digest, pairs, times, exact = np.zeros(4, np.int64), sha256(), [], [], True
        for own, stretches in portions(map(runs, texts)):
            for (n_runs, ends), part in zip(stretches, self._stretches(own, [n for n, _ in stretches])):
                exact &= part[0]
                if n_runs and exact:
                    digest.update(b";" * bool(pairs) + part[2])
                    counts += part[1]
                    pairs.append(part[3])
                    times.append(part[4])
                if not ends:
                    continue
                if not (exact and pairs):
                    yield [0] * 4, "", np.empty(0, np.int64), np.empty(0, np.int64)
                else:
                    whole = (pairs[0], times[0]) if len(pairs) == 1 else summed(np.concatenate(pairs), np.concatenate(times))
                    yield counts.tolist(), digest.hexdigest(), *whole
                counts, digest, pairs, times, exact = np.zeros(4, np.int64), sha256(), [], [], True

    def _stretches(self, own: list[str], sizes: list[int]) -> Iterator[tuple[bool, np.ndarray, bytes, np.ndarray, np.ndarray]]:
        """(whether both tokenizers keep its bytes, counts, written groups, pairs, links) of each stretch of runs."""
        found = self.encoder.find(own)
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        lost = np.bincount(stretch, ~self.encoder.exact[found], len(sizes)) > 0
        found, stretch = found[~lost[stretch]], stretch[~lost[stretch]]
        (a, a_counts), (b, b_counts) = (gathered(self.encoder.ids[v], self.encoder.bounds[v], found) for v in (0, 1))
        in_a, in_b = shared_ends(*(np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b))))
        a_ends, b_ends = np.flatnonzero(in_a) + 1, np.flatnonzero(in_b) + 1
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        group_of = np.repeat(stretch, a_counts)[a_ends - 1]

        # In every group the ids of A come first, then those of B.
        total = len(a) + len(b)
        ids, marks = np.empty(total, np.int64), np.full(total, ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
        ids[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
        marks[a_ends + b_ends - b_sizes - 1] = ord("|")
        marks[a_ends + b_ends - 1] = ord(";")
        text, widths = self.decimal.write(ids, marks)
        text = text.tobytes()
        text_ends = np.cumsum(widths)

        left, right, owner, times = linked_ids(a, b, a_sizes, b_sizes)
        links = np.bincount(group_of, a_sizes * b_sizes, len(sizes)).astype(np.int64)
        keys, times = summed(group_of[owner] << 40 | left.astype(np.int64) * len(self.b.bytes) + right, times)
        limits = np.searchsorted(keys, np.arange(len(sizes) + 1) << 40)
        keys &= (1 << 40) - 1

        groups = np.bincount(group_of, minlength=len(sizes))
        n_a, n_b = (np.bincount(group_of, n, len(sizes)).astype(np.int64) for n in (a_sizes, b_sizes))
        tokens = np.cumsum(n_a + n_b)
        for s in range(len(sizes)):
            start = text_ends[tokens[s] - n_a[s] - n_b[s] - 1] if tokens[s] > n_a[s] + n_b[s] else 0
            end = text_ends[tokens[s] - 1] - 1 if groups[s] else start
            at = slice(limits[s], limits[s + 1])
            yield not lost[s], np.array([n_a[s], n_b[s], groups[s], links[s]]), text[start:end], keys[at], times[at]


def align_texts(documents: DataFrame, id_col: str, a_file: bytes, b_file: bytes) -> DataFrame:
    """Per text: its counts, the digest of its groups, and its linked pairs of ids (``pairs``) with their ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for batch in slices(batches, "text"):
            rows = list(aligner.align(batch.column("text").to_pylist()))
            ends = np.cumsum([0, *(len(row[2]) for row in rows)])
            lists = [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([row[i] for row in rows]), kind))
                for i, kind in ((2, pa.int64()), (3, pa.int32()))
            ]
            counts = [pa.array([row[0][i] for row in rows], pa.int64()) for i in range(4)]
            digests = pa.array([row[1] for row in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *counts, digests, *lists], names=names)

    # Rows are numbered, as ids may repeat.
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.make_valid_utf8("text").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    names = ["row", "id", *COUNTS, "groups_sha256", "pairs", "times"]
    return texts.mapInArrow(
        run, f"row long, id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs array<long>, times array<int>"
    )


def align_tokenizers(documents: DataFrame, id_col: str = "doc_id", folder: str | None = None,
                     a_name: str = "byte_bpe_50k.json", b_name: str = "piece_bpe_32k.model") -> DataFrame:
    """Groups and links of two tokenizers per text, and how usual its links are in all texts.

    ``a_name`` is a byte-level BPE file and ``b_name`` a piece model in ``folder``
    (by default TOKENIZER_DIR).  The count of a pair of ids is the number of texts
    that link it.  Returns the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair has the highest count of all pairs with its id of
    A), ``count_sum`` (the counts of all links, summed) and ``groups_sha256``.
    Null and empty texts, and texts whose bytes one of the tokenizers does not keep,
    have no tokens: zeros and an empty digest.  Repeated rows count each time.
    """
    a_file, b_file = read_file(a_name, folder), read_file(b_name, folder)
    b_size = len(PieceVocabulary(b_file).bytes)
    aligned = written(align_texts(documents, id_col, a_file, b_file), "aligned")
    counts = written(aligned.select(F.explode("pairs").alias("key")).groupBy("key").count(), "pairs")
    # One row for every id of the vocabulary at most.
    highest = counts.groupBy(F.floor(F.col("key") / b_size).alias("a")).agg(F.max("count").alias("highest"))
    taken, others = most_frequent(counts, HELD_PAIRS)
    held = Frequent(taken)
    best = highest.toArrow()
    best_of = np.zeros(len(ByteLevelVocabulary(a_file).bytes), np.int64)
    best_of[best["a"].to_numpy()] = best["highest"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = (batch.column(name).flatten().to_numpy() for name in ("pairs", "times"))
            bounds = np.append(0, np.cumsum(batch.column("pairs").value_lengths().to_numpy()))
            count, here = held.find(pairs)
            is_best = here & (count == best_of[pairs // b_size])
            totals = [np.append(0, np.cumsum(n * times)) for n in (is_best, count)]
            left = np.append(0, np.cumsum(~here))[bounds]
            columns = [pa.array(total[bounds[1:]] - total[bounds[:-1]], pa.int64()) for total in totals]
            rest = [pa.ListArray.from_arrays(pa.array(left, pa.int32()), pa.array(values[~here])) for values in (pairs, times)]
            kept = [batch.column(name) for name in plain]
            yield pa.RecordBatch.from_arrays([*kept, *columns, *rest], names=[*plain, "n_best", "count_sum", "pairs", "times"])

    plain = ["row", "id", *COUNTS, "groups_sha256"]
    schema = aligned.select(*plain, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"), "pairs", "times").schema
    tallied = written(aligned.mapInArrow(run, schema), "tallied")
    links = tallied.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("key"), "link.times")
    rest = (
        links.join(others, "key")
        .join(highest, F.floor(F.col("key") / b_size) == F.col("a"))
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("count") == F.col("highest"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("count") * F.col("times")).alias("more_count"),
        )
    )
    return tallied.join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        *COUNTS,
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
