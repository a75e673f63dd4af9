"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``labels``
(doc_id, quality, toxic) as Parquet.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.llm import (
    embedding_dedup,
    html_extraction,
    language_id,
    language_model,
    merkle_manifest,
    mixing,
    packing,
    quality_rules,
    subword_quality,
    token_alignment,
    toxicity,
    warc,
    weighted_minhash,
)
from pedalstream.llm.samples import held_out
from pedalstream.sources.tables import load_table


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents, padded as little as 16 lengths allow."""
    return packing.pack_batches(load_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and the one document kept of each."""
    return weighted_minhash.duplicate_classes(load_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and connected components of all embedding vectors."""
    return embedding_dedup.link_vectors(load_table(spark, folder, "embeddings"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    mix = mixing.mix_sources(load_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "draws")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, broken rules and the verdict of the current policy per document."""
    ledger = quality_rules.rule_ledger(load_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        *quality_rules.MEASURES[:5],
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "n_lines",
        "fail_bits",
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_main_text(load_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a record of normalised archives, read back from them."""
    return warc.archive_pages(load_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def scored_documents(spark: SparkSession, folder: str, label: str, model, parts: int, part: int) -> DataFrame:
    """Train on the labelled rows outside the held-out part and score all documents."""
    documents, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    trained = model.train(documents, labels, label, ~held_out(parts, part))
    return model.score_texts(documents, trained).select(
        "doc_id", held_out(parts, part).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Text quality of every document, learned from ``labels.quality``."""
    return scored_documents(spark, folder, "quality", subword_quality, parts=4, part=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels.toxic``."""
    return scored_documents(spark, folder, "toxic", toxicity, parts=3, part=1)


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and web page; each row has a doc_id or a page_id.

    Documents have no address, so their source takes the place of the host.
    """
    documents = load_table(spark, folder, "documents")
    pages = language_id.page_evidence(load_table(spark, folder, "pages"))
    texts = documents.select("doc_id", "text", F.col("source").alias("host"))
    everything = texts.unionByName(pages, allowMissingColumns=True)
    return language_id.identify_languages(everything, language_id.learn_profiles(documents))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, one tree per language, and a check that finds altered texts.

    In every third document, by a checksum of its id, the capitals A-Z are made
    small before its proof is checked, so the proof must fail if there are any.
    """
    whole = ["doc_id", "source", "lang", "n_chars"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, merkle_manifest.row_digest(*whole, small))
    leaf = merkle_manifest.row_digest(*whole, "text")
    proofs = merkle_manifest.manifest(load_table(spark, folder, "documents"), leaf, "lang", "doc_id", keep={"altered": altered})
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.witness_digest().alias("proof_sha256"),
        merkle_manifest.folded(F.coalesce("altered", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how usual the links between their ids are."""
    return token_alignment.align_tokenizers(load_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from four in five of them."""
    documents = load_table(spark, folder, "documents")
    model = language_model.learn(documents.where(~held_out(5, 1)))
    return language_model.score_texts(documents, model, keep={"held_out": held_out(5, 1)})
