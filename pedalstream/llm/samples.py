"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.llm.text import slices

# (text bytes, text bounds) -> (features sorted within each text and without repeats, their counts, bounds)
Featurise = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the part kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def counted(features: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct features and how often it has them."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.int64), np.diff(bounds))
    keys, counts = np.unique((owner << bits) | features.astype(np.int64), return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(bounds), dtype=np.int64) << bits)
    return keys & ((1 << bits) - 1), counts, ends


def labelled_features(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int, featurise: Featurise
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, features, counts) of at most ``rows`` labelled documents.

    The rows with the smallest hash of their id are taken, so the sample is the
    same in every run.  Features are computed by the executors from whole texts.
    """
    sample = (
        labels.where(usable & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )

    def run(batches):
        for batch in slices(batches, "text", 1 << 20):
            from pedalstream.llm.hashing import text_bytes

            features, counts, ends = featurise(*text_bytes(batch.column("text")))
            lists = [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                for values in (features, counts)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], names=columns)

    columns = ["doc_id", "label", "features", "counts"]
    # The sample is small by construction, so it may go to every executor.
    chosen = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")
    found = chosen.mapInArrow(run, "doc_id long, label int, features array<int>, counts array<int>").toArrow()
    rows_found = [
        (doc_id, found["label"][i].as_py(), found["features"][i].values, found["counts"][i].values)
        for i, doc_id in enumerate(found["doc_id"].to_pylist())
    ]
    rows_found.sort(key=lambda row: (hash(row[0]) * 2654435761 % (1 << 32), row[0], row[1], len(row[2])))
    return [(y, np.asarray(f), np.asarray(c)) for _, y, f, c in rows_found]
