"""What a word is, and how tasks walk over texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

# A word is a run of anything but these six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)
ASCII_SPACE = " \t\n\v\f\r"


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``max_bytes`` of ``column``.

    Keeps a task's memory independent of how many rows Spark puts in a batch.
    A single longer text forms a slice of its own.
    """
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, int(rows * max_bytes / max(1, batch.column(column).nbytes)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)
