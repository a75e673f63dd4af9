"""Quality rules as a bitmask ledger.

Every document is measured once.  Each rule sets one bit of ``fail_bits`` when
the document breaks it, and the ledger keeps the bits beside the measurements.
A policy is a named set of rules, so applying another version of it, or asking
what a rule alone removes, is bit arithmetic on the ledger and never reads the
texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstream.llm.text import ASCII_SPACE, WORD, slices

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rule name -> SQL condition under which a document fails it.  A rule's bit is
# its position; append new rules at the end, as stored ledgers keep their bits.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "5 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 16 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
}

# Policy version -> the rules it applies.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text; all 0 for a null text.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, first occurrence included; ``n_dup_lines`` the
    lines with a word that equal an earlier line.
    """
    if not text:
        return (0,) * len(MEASURES)
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        end = 0
        for start, window in enumerate(windows):
            if found[window] > 1:
                repeated += start + 3 - max(start, end)
                end = start + 3
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def rule_ledger(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """One row per document: the columns to ``keep``, every measurement and ``fail_bits``.

    Null and empty texts measure 0 everywhere and so fail ``too_few_words``;
    repeated rows are measured each.
    """
    source = documents.select(*keep, F.col(text_col).alias("_text"))
    schema = T.StructType([source.schema[c] for c in keep] + [T.StructField(m, T.LongType()) for m in MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = [measure(text.as_py()) for text in batch.column("_text")]
            columns = [*batch.columns[:-1], *(pa.array(column, pa.int64()) for column in zip(*rows))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *MEASURES])

    bits = sum(
        (F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())),
        F.lit(0),
    )
    return source.mapInArrow(run, schema).withColumn("fail_bits", bits.cast("long"))


def passes(policy: str, bits: str = "fail_bits") -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and that fail it alone.

    The second number is what dropping the rule from the policy would bring
    back.  The ledger is first counted by its bits, so what is shuffled does
    not grow with the documents.
    """
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).alias("mask")) for r in POLICIES[policy]))
    failed = F.col("fail_bits").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    return (
        ledger.groupBy(failed.alias("bits"))
        .agg(F.count("*").alias("n"))
        .select("bits", "n", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.mask")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.mask"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )
