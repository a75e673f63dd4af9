"""Mixing of sources to target weights.

A source's documents are laid out in a random but fixed order, cut into blocks
of about equal size.  The mix takes a source's blocks from the front until its
target is met, and starts over for a target above the source's own size.  Which
output shard gets which block is decided by a tree: the number of blocks of
every source is split between two halves of the shards as drawing without
replacement would split it (a multivariate hypergeometric draw), and so on down
to single shards.  The quotas stay exact at every node, and each shard is a fair
sample of the whole mix that can be shuffled on its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalstream.llm.tables import written
from pedalstream.llm.text import WORD_PATTERN


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its source's size.

    What a source cannot take is shared among the others by weight until no
    share is above its limit.
    """
    targets = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        left -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def shard_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source (column) each shard (row) gets.

    Rows add up to numbers of blocks that differ by at most one, columns to
    ``blocks``.
    """
    draw = np.random.default_rng(seed)
    quotas = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(first: int, last: int, held: np.ndarray) -> None:
        if last - first == 1:
            quotas[first] = held
            return
        middle = (first + last) // 2
        part = int(held.sum()) * (middle - first) // (last - first)
        left = draw.multivariate_hypergeometric(held, part, method="marginals")
        split(first, middle, left)
        split(middle, last, held - left)

    split(0, shards, np.asarray(blocks, dtype=np.int64))
    return quotas


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: int = 2,
    block_words: int = 1 << 20,
    shard_words: int = 1 << 26,
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """One row per document with what the mix takes of it.

    ``weights`` apply to the sources in code point order, null last, and repeat.
    The mix has ``share`` times the words of all documents; no source gives more
    than ``most`` times its own.  ``taken`` is a document's number of words in
    the mix, repeats counted, and ``draws`` its occurrences: the output shard and
    the number of words.  Documents are taken whole, but for the last one of a
    source's last round, of which the mix takes the words missing to the target.
    With ``whole`` it takes that one whole too, or leaves it out, whichever ends
    nearer to the target.

    ``text_hash`` tells apart rows that share a ``doc_id``.  Null and wordless
    texts have size 0 and are taken 0 times.  Only one row per source and the
    numbers of blocks reach the driver.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = written(
        documents.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ),
        "sizes",
    )
    by_source = F.col("source").asc_nulls_last()
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(by_source).collect()
    sizes = [row["size"] for row in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)

    # A source's words in whole rounds, and its blocks.
    wanted = [round(t) for t in targets]
    n_blocks = [1 + size // block_words for size in sizes]
    plan = spark.createDataFrame(
        [(i, row["source"], row["size"], t, w, n) for i, (row, t, w, n) in enumerate(zip(sources, targets, wanted, n_blocks))],
        "source_no long, source string, source_size long, target double, wanted long, n_blocks long",
    )
    order = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    placed = placed.withColumns({"place": order, "block": F.pmod(order, "n_blocks")})

    # Blocks in the order of their source, and the words before each.
    key = ["source_no", "block"]
    before = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(
        placed.groupBy(*key, "source_size", "wanted")
        .agg(F.sum("size").alias("words"))
        .withColumn("block_start", F.coalesce(F.sum("words").over(before), F.lit(0))),
        "blocks",
    )
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
    drawn = blocks.select(*key, "source_size", "wanted", "block_start", "words", rounds).where(
        "words > 0 AND block_start + round * source_size < wanted"
    )
    counts = {row["source_no"]: row["count"] for row in drawn.groupBy("source_no").count().collect()}
    shards = 1 + sum(wanted) // shard_words
    quotas = shard_quotas([counts.get(i, 0) for i in range(len(sizes))], shards, seed)
    ends = np.cumsum(quotas, axis=0)
    spans = [
        (i, s, int(ends[s, i] - quotas[s, i]), int(ends[s, i]) - 1)
        for s, i in zip(*(index.tolist() for index in np.nonzero(quotas)))
    ]
    seats = spark.createDataFrame(spans, "source_no long, shard long, first long, last long").select(
        "source_no", "shard", F.explode(F.sequence("first", "last")).alias("seat")
    )
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64("block", "round", F.lit(seed)), "block", "round")
    seated = (
        drawn.withColumn("seat", (F.row_number().over(shuffled) - 1).cast("long"))
        .join(seats, ["source_no", "seat"])
        .groupBy(*key)
        .agg(F.map_from_entries(F.collect_list(F.struct("round", "shard"))).alias("shards"))
    )
    blocks = blocks.select(*key, "block_start").join(seated, key, "left")

    # A document's place in its source, and how much of it each round covers.
    inside = Window.partitionBy(*key).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("block_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))

    def part(number: int):
        left = F.col("wanted") - number * F.col("source_size") - F.col("start")
        words = F.least(F.greatest(left, F.lit(0)), F.col("size"))
        if whole:
            words = F.when(2 * words >= F.col("size"), F.col("size")).otherwise(0)
        return F.struct(F.element_at("shards", F.lit(number)).alias("shard"), words.cast("long").alias("words"))

    draws = F.filter(F.array(*(part(number) for number in range(most))), lambda draw: draw["words"] > 0)
    return (
        placed.join(blocks, key)
        .withColumn("start", start)
        .withColumn("draws", draws)
        .select(
            "doc_id",
            "text_hash",
            "source",
            "size",
            "source_size",
            "target",
            F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"]).alias("taken"),
            "draws",
        )
    )


def draw_documents(documents: DataFrame, mix: DataFrame, pieces: int = 8) -> DataFrame:
    """The mix itself: every occurrence of a document as a row, shuffled inside its shard.

    Returns the columns of ``documents``; a document that the mix takes only in
    part is cut after the words taken, white space kept.  A shard is written in
    ``pieces``, among which its documents are dealt at random.
    """
    columns = [F.col(f"d.{c}") for c in documents.columns if c not in ("text", "n_chars")]
    draws = mix.where("taken > 0").dropDuplicates(["doc_id", "text_hash"]).select(
        "doc_id", "text_hash", "size", F.posexplode("draws").alias("round", "draw")
    )
    same = (F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))) & (F.xxhash64("d.text") == F.col("m.text_hash"))
    words = F.regexp_extract_all("d.text", F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    cut = F.array_join(F.slice(words, F.lit(1), F.col("m.draw.words").cast("int")), "")
    text = F.when(F.col("m.draw.words") < F.col("m.size"), cut).otherwise(F.col("d.text"))
    mixed = (
        documents.alias("d")
        .join(draws.alias("m"), same)
        .select(*columns, text.alias("text"), F.col("m.draw.shard").alias("_shard"), F.col("m.round").alias("_round"))
    )
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    place = F.xxhash64("doc_id", "_round")
    return (
        mixed.withColumns({"_place": place, "_piece": F.pmod(place, F.lit(pieces))})
        .repartition("_shard", "_piece")
        .sortWithinPartitions("_shard", "_piece", "_place")
        .select(*documents.columns)
    )
