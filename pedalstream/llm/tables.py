"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pedalstream.settings import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Cuts the lineage: what is computed from the table later survives the loss
    of an executor without computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
