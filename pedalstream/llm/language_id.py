"""Language identification that weighs all evidence about a document.

Bayes' rule combines how likely the text is in each language (byte n-grams),
the language that the markup declares, and what is known about the address: the
languages seen on the same host, smoothed by those of its suffix (``.de``),
smoothed in turn by those of the whole corpus.  The address counts and the
reliability of declarations come from grouped aggregations over the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.hashing import byte_ngrams, byte_table, sums, text_bytes
from pedalstream.llm.tables import written
from pedalstream.llm.text import slices

BITS = 16
NGRAM = 4
# Neighbouring n-grams overlap, so each counts as this share of a free observation.
WEIGHT = 0.25
# Share of n-grams that a text in a language has from elsewhere: names, codes, borrowed words.
FOREIGN = 0.1
UNKNOWN = "und"


class Profiles(NamedTuple):
    """``languages`` and the log-probability of every n-gram bucket in each, by column.

    The last language is ``UNKNOWN``, in which all n-grams are equally likely.
    """

    languages: list[str]
    log_odds: np.ndarray


def letter_ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of lower-case letters; digits, signs and white space are all alike."""
    table = byte_table(letters_only=True)
    table[ord("0") : ord("9") + 1] = 0
    return byte_ngrams(data, bounds, NGRAM, BITS, table)


def learn_profiles(texts: DataFrame, rows: int = 4_000, id_col: str = "doc_id", lang_col: str = "lang") -> Profiles:
    """N-gram profiles of all languages named in ``lang_col``.

    A language is learned from the whole texts of about ``rows`` of its rows, or of
    all if it has no more: those with a small hash, one at least.  Rows without a
    language or text teach nothing.
    """
    lang = F.lower(F.trim(F.col(lang_col)))
    marks = 1 << 30
    mark = F.pmod(F.xxhash64(id_col, "text"), F.lit(marks))
    named = texts.select(lang.alias("lang"), "text", mark.alias("mark")).where("lang != '' AND text != ''")
    # One row per language, so it may go to every executor.
    spread = named.groupBy("lang").agg(F.count("*").alias("found"), F.min("mark").alias("first"))
    drawn = (F.col("mark") * F.col("found") < rows * marks) | (F.col("mark") == F.col("first"))
    chosen = named.join(F.broadcast(spread), "lang").where(drawn).select("lang", "text")

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch.column("text"))
            hashes, blank = letter_ngrams(data, bounds)
            names = np.asarray(batch.column("lang").to_pylist(), dtype=object)
            owner = np.repeat(names, np.diff(bounds))
            owner[blank] = None
            for name in set(names):
                counts = np.bincount(hashes[owner == name], minlength=1 << BITS)
                some = np.flatnonzero(counts)
                columns = [pa.array([name] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "n"])

    counts = chosen.mapInArrow(run, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = np.asarray(counts["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    table = np.zeros((1 << BITS, len(languages) + 1), np.float64)
    for column, name in enumerate(languages):
        own = names == name
        table[np.asarray(counts["bucket"])[own], column] = np.asarray(counts["n"])[own]
    shares = (1 - FOREIGN) * table / np.maximum(table.sum(axis=0), 1) + FOREIGN / len(table)
    shares[:, -1] = 1 / len(table)
    return Profiles([*languages, UNKNOWN], np.log(shares).astype(np.float32))


def text_likelihoods(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """Replace ``text`` by ``evidence``: its log-likelihood in every language, the best one at 0."""
    keep = [c for c in documents.columns if c != "text"]
    source = documents.select(*keep, "text")
    shared = documents.sparkSession.sparkContext.broadcast(np.ascontiguousarray(profiles.log_odds.T))
    schema = source.select(*keep, F.array(F.lit(0.0)).alias("evidence")).schema

    def run(batches):
        tables = shared.value
        for batch in slices(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch.column("text"))
            hashes, blank = letter_ngrams(data, bounds)
            total = np.empty((batch.num_rows, len(tables)))
            for column, table in enumerate(tables):
                found = table[hashes]
                found[blank] = 0
                total[:, column] = WEIGHT * sums(found, bounds)
            total -= total.max(axis=1, keepdims=True)
            ends = pa.array(np.arange(batch.num_rows + 1) * len(tables), pa.int32())
            evidence = pa.ListArray.from_arrays(ends, pa.array(total.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), evidence], names=[*keep, "evidence"])

    return source.mapInArrow(run, schema)


def most_likely(values: Column, languages: list[str]) -> Column:
    """The language with the largest value, the first one in a tie."""
    return F.element_at(F.array(*map(F.lit, languages)), F.array_position(values, F.array_max(values)).cast("int"))


def identify_languages(
    documents: DataFrame, profiles: Profiles, strength: float = 10.0, least: float = 0.34
) -> DataFrame:
    """``language``, its ``confidence`` and ``accepted`` for every document.

    ``documents`` has ``text``, ``declared`` (a language code or null), ``host``
    and ``suffix`` (or null); their other columns are kept.  ``strength`` is how
    many documents the wider level counts for when it smooths a host's or a
    suffix's shares.  Texts of no known language, and those whose best language
    has a posterior below ``least``, are not accepted.  Null and empty texts, and
    those too short for evidence, say nothing and leave the hosts' shares alone; the
    other evidence decides; if there is none they are ``und``.
    """
    languages = profiles.languages
    guess = most_likely(F.col("evidence"), languages)
    silent = F.length(F.trim(F.coalesce("text", F.lit("")))) == 0
    code = F.regexp_extract(F.lower(F.coalesce("declared", F.lit(""))), "^[a-z]{2,3}", 0)
    prepared = documents.withColumns({"declared": code, "silent": silent})
    scored = text_likelihoods(prepared, profiles)
    if len(languages) > 1:
        # A text too short for any evidence is as likely in all languages.
        scored = scored.withColumn("silent", F.col("silent") | (F.array_min("evidence") == 0))
    scored = written(scored.withColumn("guess", F.when(~F.col("silent"), guess)), "likelihoods")

    # One pass of counts serves all levels: corpus, suffix and host.
    shares = [F.count(F.when(F.col("guess") == name, True)).cast("double").alias(f"n{i}") for i, name in enumerate(languages)]
    numbers = [f"n{i}" for i in range(len(languages))]
    by_host = written(scored.groupBy("suffix", "host").agg(*shares), "hosts")
    agreed = F.count(F.when(F.col("declared") == F.col("guess"), True))
    said = F.count(F.when((F.col("declared") != "") & F.col("guess").isNotNull(), True))
    right, told = scored.agg(agreed, said).first()
    reliability = (right + 1) / (told + 2)
    counts = [value or 0.0 for value in by_host.agg(*(F.sum(n) for n in numbers)).first()]
    corpus = [(count + 1) / (sum(counts) + len(languages)) for count in counts]

    def smoothed(wider: list[Column]) -> Column:
        size = sum((F.col(n) for n in numbers), F.lit(0.0))
        return F.array(*((F.col(n) + strength * share) / (size + strength) for n, share in zip(numbers, wider)))

    by_suffix = by_host.groupBy("suffix").agg(*(F.sum(n).alias(n) for n in numbers))
    by_suffix = by_suffix.select(F.col("suffix").alias("_suffix"), smoothed([F.lit(share) for share in corpus]).alias("wider"))
    priors = by_host.join(by_suffix, by_host["suffix"].eqNullSafe(F.col("_suffix"))).select(
        F.col("suffix").alias("_suffix"),
        F.col("host").alias("_host"),
        smoothed([F.col("wider")[i] for i in range(len(languages))]).alias("prior"),
    )
    same = scored["host"].eqNullSafe(F.col("_host")) & scored["suffix"].eqNullSafe(F.col("_suffix"))
    other = (1 - reliability) / max(1, len(languages) - 1)

    def posterior(i: int, name: str) -> Column:
        heard = F.when(F.col("declared") == "", 0.0).when(F.col("declared") == name, float(np.log(reliability)))
        return F.col("evidence")[i] + F.log(F.col("prior")[i]) + heard.otherwise(float(np.log(other)))

    logs = F.array(*(posterior(i, name) for i, name in enumerate(languages)))
    total = F.aggregate("logs", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.array_max("logs")))
    given = [c for c in documents.columns if c not in ("text", "declared")]
    nothing = F.col("silent") & (F.col("declared") == "") & F.col("host").isNull()
    return (
        scored.join(priors, same)
        .withColumn("logs", logs)
        .select(
            *given,
            F.when(nothing, UNKNOWN).otherwise(most_likely(F.col("logs"), languages)).alias("language"),
            F.when(nothing, 0.0).otherwise(1 / total).alias("confidence"),
        )
        .withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("confidence") >= least))
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language, host and suffix of web pages, beside ``page_id``."""
    html = F.coalesce(F.col("html"), F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(
        "page_id",
        visible.alias("text"),
        F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", 1).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
    )
