"""The row before each row of a long sequence, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: list[str], chunk: Column, order: list[str], values: list[str], name: str = "previous"
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the row before, NULL for a key's first row.

    Rows of a key follow each other by ``order``.  ``chunk`` (such as the day) must
    rise with it: each chunk is sorted by itself, and its first row takes the last
    row of the chunk before.  So a key that holds a large share of all rows is
    spread over its chunks, and only one row per key and chunk is sorted together.
    """
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    lagged = rows.withColumn(name, F.lag(F.struct(*values)).over(within))
    last = rows.groupBy(*keys, "_chunk").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    before = last.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_chunk").alias("_k_chunk"),
        F.lag("_last").over(across).alias("_before"),
    )
    same = F.col("_chunk") == F.col("_k_chunk")
    for k in keys:
        same = same & (F.col(k) == F.col(f"_k_{k}"))
    joined = lagged.join(before, same, "left")
    return joined.select(*df.columns, F.coalesce(name, "_before").alias(name))
