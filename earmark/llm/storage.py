"""Intermediate results as files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def saved(frame: DataFrame, folder: str) -> DataFrame:
    """Write ``frame`` and scan it from there: it is computed once, and its size is known to later joins."""
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
