"""The most frequent keys of a count table, few enough for every task to hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Counts that agree to about a tenth fall into one level.
LEVELS_PER_DOUBLING = 8


class Frequent:
    """Counts of the taken keys (long), for numpy lookups."""

    def __init__(self, taken: pa.Table) -> None:
        taken = taken.sort_by("key")
        self.keys, self.counts = taken["key"].to_numpy(), taken["count"].to_numpy()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of the given keys (0 if not here), and whether each is here."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = self.keys[at] == keys
        return np.where(here, self.counts[at], 0), here


def level(count: str) -> Column:
    return F.floor(F.log2(count) * LEVELS_PER_DOUBLING).cast("int")


def most_frequent(counts: DataFrame, limit: int) -> tuple[pa.Table, DataFrame]:
    """Split ``counts`` (``key``, ``count``) into its most frequent keys, ``limit`` at most, and all others.

    Whole levels of equal or similar counts are taken from the top.
    """
    sizes = sorted(((row[0], row[1]) for row in counts.groupBy(level("count")).count().collect()), reverse=True)
    lowest, total = 1 << 30, 0
    for at, keys in sizes:
        total += keys
        if total > limit:
            break
        lowest = at
    return counts.where(level("count") >= lowest).toArrow(), counts.where(level("count") < lowest)
