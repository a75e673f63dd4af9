"""Log probabilities of whole texts under a language model learned from a corpus.

A causal self-attention model (``attention``) reads the subword ids of an existing
tokenizer.  It learns from every word of the corpus, of small ones repeatedly.  Words that
the training texts hold get a part of their chance from how often they do.

Executors train copies of the model side by side and average them between rounds.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.llm import attention as A
from pedalstream.llm.frequent import most_frequent
from pedalstream.llm.subwords import Encoder, PieceVocabulary, gathered, portions, read_file
from pedalstream.llm.tables import written
from pedalstream.llm.text import WORD, slices

# The end of a text counts as a word; no other word holds white space.
END = "\n"
GROUPS = MEMBERS = 32
# Part of a word's chance that comes from the counts of whole words.
COUNTED_SHARE = 0.15
# Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 1 << 19
BATCH = 256
ROUNDS = 4
# Blocks that one copy of the model trains on; smaller tables are read repeatedly.
BLOCKS_PER_COPY = 1 << 17
BLOCKS_PER_PACK = 256
CODEC = pa.Codec("zstd", 1)
LOG10 = np.log(10)


class Model(NamedTuple):
    """A trained model; ``words`` is a table of (word, count)."""

    file: bytes
    words: DataFrame
    tokens: int
    distinct: int
    classes: np.ndarray
    within: np.ndarray
    weights: A.Weights


def words_of(text: str | None) -> list[str]:
    """The words of a text; of its letters only A to Z lose their case."""
    return WORD.findall(text.encode().lower().decode()) if text else []


def count_words(texts: DataFrame, held: int = 1 << 19) -> DataFrame:
    """(word, count) of all words in ``text``, ends of texts included."""

    def counts(found: Counter) -> pa.RecordBatch:
        columns = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(words_of(text))
            found[END] += batch.num_rows
            if len(found) > held:
                yield counts(found)
                found.clear()
        yield counts(found)

    found = texts.select("text").mapInArrow(run, "word string, count long")
    return written(found.groupBy("word").agg(F.sum("count").alias("count")), "words")


def count_pieces(words: DataFrame, file: bytes) -> np.ndarray:
    """How often each subword id occurs in the counted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(file)
        total = np.zeros(len(vocabulary.bytes), np.int64)
        for batch in batches:
            found = list(vocabulary.encode(batch.column("word").to_pylist()))
            ids = np.fromiter((i for own in found for i in own), np.int64)
            counts = np.repeat(batch.column("count").to_numpy(), [len(own) for own in found])
            np.add.at(total, ids, counts)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["id", "count"])

    counted = words.where(F.col("word") != END).select("word", "count").mapInArrow(run, "id long, count long")
    found = counted.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(len(PieceVocabulary(file).bytes))
    total[found["id"].to_numpy()] = found["count"].to_numpy()
    return total


def piece_classes(counts: np.ndarray, starts: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(class of every id, log share of the id in its class, frequency of every class).

    Class 0 is the end of a text.  Subwords that begin a word take the rest of the
    first half of all classes, those inside words the second half, most frequent
    first; the rarest ones share the last class of their half.
    """
    half = GROUPS * MEMBERS // 2
    counts = counts + 0.5
    classes = np.empty(len(counts), np.int64)
    for own, first, last in ((starts, 1, half - 1), (~starts, half, 2 * half - 1)):
        ids = np.flatnonzero(own)
        classes[ids[np.argsort(-counts[ids], kind="stable")]] = np.minimum(np.arange(len(ids)) + first, last)
    frequencies = np.bincount(classes, counts, 2 * half)
    within = np.log(counts / frequencies[classes])
    frequencies[0] = ends
    return classes, within, np.maximum(frequencies, 0.5)


def training_blocks(texts: DataFrame, file: bytes, classes: np.ndarray) -> DataFrame:
    """For every block of all texts: the ``round`` that reads it, and the classes of the block before it, its own and the next one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceVocabulary(file))
        size = 2 * A.BLOCK + 1
        for batch in slices(batches, "text"):
            for words, stretches in portions(map(words_of, batch.column("text").to_pylist())):
                known = encoder.find(words)
                ids, lengths = gathered(encoder.ids[0], encoder.bounds[0], known)
                ends = np.append(0, np.cumsum(lengths))[np.cumsum([0, *(own for own, _ in stretches)])]
                blocks = []
                for start, end in zip(ends, ends[1:]):
                    padded = np.zeros(end - start + size + A.BLOCK, np.int32)
                    padded[A.BLOCK + 1 : A.BLOCK + 1 + end - start] = classes[ids[start:end]]
                    blocks.append(np.lib.stride_tricks.sliding_window_view(padded, size)[: end - start + 1 : A.BLOCK])
                flat = np.concatenate(blocks)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * size, pa.int32()), pa.array(flat.ravel()))
                rounds = pa.array(np.arange(len(flat), dtype=np.int32) % ROUNDS)
                yield pa.RecordBatch.from_arrays([rounds, lists], names=["round", "classes"])

    return written(texts.select("text").mapInArrow(run, "round int, classes array<int>"), "blocks")


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many blocks in one compressed value, so that moving them to the copies takes a fraction of the space."""
    for batch in batches:
        blocks = batch.column("classes").flatten().to_numpy().astype(np.uint16).reshape(-1, 2 * A.BLOCK + 1)
        some = [blocks[start : start + BLOCKS_PER_PACK] for start in range(0, len(blocks), BLOCKS_PER_PACK)]
        values = [CODEC.compress(part.tobytes(), asbytes=True) for part in some]
        yield pa.RecordBatch.from_arrays([pa.array(map(len, some), pa.int32()), pa.array(values, pa.binary())], names=["blocks", "packed"])


def unpacked(blocks: int, packed: bytes) -> np.ndarray:
    size = 2 * A.BLOCK + 1
    return np.frombuffer(CODEC.decompress(packed, blocks * size * 2), np.uint16).reshape(blocks, size)


def averaged(copies: DataFrame, count: int, group: int = 64) -> A.Weights | None:
    """Mean of the trained copies (``copy``, ``steps``, ``weights``), weighted by their steps."""

    def run(table: pa.Table) -> pa.Table:
        steps = table["steps"].to_pylist()
        total: A.Weights = {}
        for own, blob in zip(steps, table["weights"]):
            for name, value in pickle.loads(blob.as_py()).items():
                total[name] = total.get(name, 0) + value * np.float32(own / sum(steps))
        row = {"copy": [table["copy"][0].as_py() // group], "steps": [sum(steps)], "weights": [pickle.dumps(total)]}
        return pa.table(row, schema=table.schema)

    # Every level of averaging leaves one copy of ``group``, so no task and not the driver reads them all.
    while count > group:
        copies = copies.groupBy(F.floor(F.col("copy") / group)).applyInArrow(run, copies.schema)
        count = -(-count // group)
    found = copies.toArrow()
    return pickle.loads(run(found)["weights"][0].as_py()) if found.num_rows else None


def train(blocks: DataFrame, weights: A.Weights, rate: float = 0.01) -> A.Weights:
    """Train copies of the model on parts of the blocks; every round starts from the mean of the last one.

    Each round reads its own share of the blocks once; of a small table, all blocks or its share repeatedly.
    """
    rows = blocks.count()
    copies = max(1, round(rows / BLOCKS_PER_COPY))
    repeats = max(1.0, BLOCKS_PER_COPY / max(rows, 1))
    shared = repeats < ROUNDS
    passes = repeats if shared else repeats / ROUNDS

    for number in range(ROUNDS):
        start, own_rate = pickle.dumps(weights), rate * (1 - number / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            parts = [unpacked(**row) for batch in batches for row in batch.to_pylist()]
            if not parts:
                return
            own = np.concatenate(parts)
            copy = TaskContext.get().partitionId()
            draw, model = np.random.default_rng([number, copy]), A.Adam(pickle.loads(start), own_rate)
            steps = int(np.ceil(len(own) * passes / BATCH))
            order = np.concatenate([draw.permutation(len(own)) for _ in range(-(-steps * BATCH // len(own)))])
            for step in range(steps):
                some = own[order[step * BATCH : (step + 1) * BATCH]]
                _, slopes = A.gradients(model.weights, some[:, : A.BLOCK], some[:, A.BLOCK : -1], some[:, A.BLOCK + 1 :])
                model.step(slopes)
            row = {"copy": [copy], "steps": [model.steps], "weights": [pickle.dumps(model.weights)]}
            yield from pa.table(row, schema=pa.schema([("copy", pa.int64()), ("steps", pa.int64()), ("weights", pa.binary())])).to_batches()

        chosen = blocks.where(F.col("round") == number) if shared else blocks
        moved = chosen.select("classes").mapInArrow(packed, "blocks int, packed binary").repartition(copies)
        trained = moved.mapInArrow(run, "copy long, steps long, weights binary")
        weights = averaged(trained, copies) or weights
    return weights


def learn(documents: DataFrame, folder: str | None = None, name: str = "piece_bpe_32k.model") -> Model:
    """Learn from the column ``text`` of all rows; ``name`` is a piece model in ``folder`` (by default TOKENIZER_DIR)."""
    file = read_file(name, folder)
    words = count_words(documents)
    tokens, distinct, ends = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("count"))), F.lit(0))
    ).first()
    starts = np.array([name[:1] == b" " for name in PieceVocabulary(file).bytes])
    classes, within, frequencies = piece_classes(count_pieces(words, file), starts, ends)
    blocks = training_blocks(documents, file, classes)
    weights = train(blocks, A.new_weights(frequencies.reshape(GROUPS, MEMBERS)))
    return Model(file, words, tokens, distinct, classes, within, weights)


class WordEncoder(Encoder):
    """Also remembers the count of every word, if it is among the held ones, and else 0."""

    def __init__(self, vocabulary: PieceVocabulary, held: dict[str, int]) -> None:
        self.held = held
        super().__init__(vocabulary)

    def _forget(self) -> None:
        super()._forget()
        self.counts = np.empty(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        super()._learn(new)
        self.counts = np.append(self.counts, [self.held.get(word, 0) for word in new])


class Scorer:
    """Scores texts within one task."""

    def __init__(self, model: Model, held: dict[str, int], end_count: int) -> None:
        self.model, self.end_count = model, end_count
        self.encoder = WordEncoder(PieceVocabulary(model.file), held)
        self.history = np.zeros(A.BLOCK + 1, np.int64)

    def word_chances(self, words: list[str], stretches: list[tuple[int, bool]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(numbers of the words, log chance of each word, log chance of the end after every stretch)."""
        found = self.encoder.find(words)
        ids, lengths = gathered(self.encoder.ids[0], self.encoder.bounds[0], found)
        word_ends = np.cumsum(lengths)
        stretch_ends = np.append(0, word_ends)[np.cumsum([size for size, _ in stretches])]
        sizes = np.diff(stretch_ends, prepend=0)
        # Every stretch starts a new block with the token before its first one.
        blocks = sizes // A.BLOCK + 1
        first_block = np.cumsum(blocks) - blocks
        shift = first_block * A.BLOCK - (stretch_ends - sizes)
        place = np.arange(len(ids)) + np.repeat(shift, sizes)
        own, target = np.zeros((2, blocks.sum() * A.BLOCK), np.int64)
        target[place] = own[place + 1 - (place + 1 == len(own))] = self.model.classes[ids]
        own, target = own.reshape(-1, A.BLOCK), target.reshape(-1, A.BLOCK)
        before = np.roll(own, 1, axis=0)
        before[first_block] = 0
        before[0], own[0, 0] = self.history[:-1], self.history[-1]
        self.history = np.zeros_like(self.history)
        if not stretches[-1][1]:
            last = np.concatenate([before[first_block[-1]], own[first_block[-1] :].ravel()[: sizes[-1] + 1]])
            self.history = last[-len(self.history) :]

        parts = [A.chances(self.model.weights, *(x[i : i + 4096] for x in (before, own, target)), GROUPS // 2) for i in range(0, len(own), 4096)]
        chance, starting = (np.concatenate(part).astype(np.float64) for part in zip(*parts))
        end = first_block * A.BLOCK + sizes
        if not len(ids):
            return found, np.empty(0), chance[end] - starting[end]
        first = word_ends - lengths
        # A word's chance includes that another word or the end follows it, but not that it may begin.
        chances = np.add.reduceat(chance[place] + self.model.within[ids], first)
        chances += starting[place[word_ends - 1] + 1] - starting[place[first]]
        return found, chances, chance[end] - starting[end]

    def score(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, list[str], np.ndarray]]:
        """(words, known words, base score, score, words to be joined, their log chances) of every text."""
        tokens, distinct = self.model.tokens, self.model.distinct
        total, left, chances_left = np.zeros(4), [], []
        for words, stretches in portions(map(words_of, texts)):
            found, chances, ends = self.word_chances(words, stretches)
            counts = self.encoder.counts[found]
            held = counts > 0
            scores = [held, np.where(held, base_score(counts, tokens, distinct), 0), np.where(held, mixed_score(chances, counts, tokens), 0)]
            sums = [np.append(0, np.cumsum(values)) for values in scores]
            start = 0
            for (size, is_end), end_chance in zip(stretches, ends):
                stop = start + size
                total += [size, *(values[stop] - values[start] for values in sums)]
                rest = np.flatnonzero(~held[start:stop]) + start
                left += map(words.__getitem__, rest.tolist())
                chances_left.append(chances[rest])
                start = stop
                if is_end:
                    count = self.end_count
                    total += [1, count > 0, base_score(count, tokens, distinct), mixed_score(end_chance, count, tokens)]
                    yield int(total[0]), int(total[1]), total[2], total[3], left, np.concatenate(chances_left)
                    total, left, chances_left = np.zeros(4), [], []


def base_score(count, tokens: int, distinct: int):
    """Log10 of a word's smoothed share of all training words."""
    return np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))


def mixed_score(chance, count, tokens: int):
    """Log10 chance of a word from its log chance by the model and its count."""
    counted = np.log(np.maximum(COUNTED_SHARE * count / max(tokens, 1), 1e-300))
    return np.logaddexp(chance + np.log(1 - COUNTED_SHARE), counted) / LOG10


def score_texts(documents: DataFrame, model: Model, id_col: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """Log10 probability of every whole text, with the counts and the smoothed word frequencies to compare it with.

    Returns the id, the columns of ``keep``, ``n_tokens`` (words and the end),
    ``n_known`` (those that the training texts hold), ``train_tokens``,
    ``base_score`` (word frequencies alone) and ``score``.  A null or empty text is
    an end only.  Repeated rows are scored each time.
    """
    end_count = (model.words.where(F.col("word") == END).select("count").first() or [0])[0]
    held, others = most_frequent(model.words.select(F.col("word").alias("key"), "count"), HELD_WORDS)
    counts = dict(zip(held["key"].to_pylist(), held["count"].to_pylist()))
    small = model._replace(words=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(small, counts, end_count)
        for batch in slices(batches, "text", 1 << 20):
            *numbers, keys, chances = zip(*scorer.score(batch.column("text").to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
            values = pa.array(chain.from_iterable(keys), pa.string()), pa.array(np.concatenate(chances))
            lists = [pa.ListArray.from_arrays(ends, part) for part in values]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("kept"), *map(pa.array, numbers), *lists], names=names)

    kept = F.struct(F.col(id_col).alias(id_col), *[column.alias(name) for name, column in (keep or {}).items()])
    texts = documents.select(F.monotonically_increasing_id().alias("row"), kept.alias("kept"), F.make_valid_utf8("text").alias("text"))
    names = ["row", "kept", "n_tokens", "n_known", "base_score", "score", "keys", "chances"]
    kinds = "n_tokens long, n_known long, base_score double, score double, keys array<string>, chances array<double>"
    scored = written(texts.mapInArrow(run, f"row long, kept {texts.schema['kept'].dataType.simpleString()}, {kinds}"), "scored")

    # Words beyond the held ones take their counts, if any, from a join.
    count, chance = F.coalesce("count", F.lit(0)), F.col("chance")
    counted = F.lit(COUNTED_SHARE / max(model.tokens, 1)) * count
    rest = (
        scored.select("row", F.explode(F.arrays_zip("keys", "chances")).alias("word"))
        .select("row", F.col("word.keys").alias("key"), F.col("word.chances").alias("chance"))
        .join(others, "key", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("more_known"),
            F.sum(F.log10((count + 0.5) / F.lit(model.tokens + 0.5 * (model.distinct + 1)))).alias("more_base"),
            F.sum(
                F.when(count == 0, (chance + float(np.log(1 - COUNTED_SHARE))) / float(LOG10)).otherwise(
                    F.log10(F.exp(chance) * (1 - COUNTED_SHARE) + counted)
                )
            ).alias("more_score"),
        )
    )
    return scored.join(rest, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
