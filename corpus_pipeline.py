"""From raw documents to training batches, in five stages.

1. ``language_id``: documents in no known language go.
2. ``quality_rules``: documents that break a rule of the current policy go.
3. ``near_duplicates``: one document of each group of near duplicates stays.
4. ``mix_sources``: sources are drawn to their target weights; a document may
   be left out or occur twice.
5. ``pack_batches``: the rest is packed into batches with little padding.

Every stage but the last returns the columns of ``documents`` and works on all
that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.llm import language_id, mixing, packing, quality_rules, weighted_minhash
from pedalstream.llm.tables import written
from pedalstream.sources.tables import load_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the text, helped by its source, does not tell."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.col("source").alias("host"))
    texts = texts.withColumns({"declared": F.lit(None).cast("string"), "suffix": F.lit(None).cast("string")})
    found = language_id.identify_languages(texts, language_id.learn_profiles(docs))
    # Written first, as the known size of a table decides whether the texts need to be shuffled.
    rejected = written(found.where("NOT accepted").select("doc_id", "text_hash"), "rejected").alias("r")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_hash"))
    return docs.alias("d").join(rejected, same, "left_anti")


def passing_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a rule of the current policy."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    ledger = quality_rules.rule_ledger(whole, keep=("document",))
    return ledger.where(quality_rules.passes("v1")).select("document.*")


def without_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return weighted_minhash.drop_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw whole documents so that sources come near their target weights."""
    return mixing.draw_documents(docs, written(mixing.mix_sources(docs, whole=True), "mix"))


def packed_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training batches."""
    return packing.pack_batches(docs)


STAGES = [
    ("language_id", known_languages),
    ("quality_rules", passing_rules),
    ("near_duplicates", without_duplicates),
    ("mix_sources", mixed_sources),
    ("pack_batches", packed_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each writes a table that the next one reads."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
