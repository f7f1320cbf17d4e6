"""Counting how often the rows of an input are computed."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """``df``, and the number of its rows that have been computed, repeats included."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def pass_on(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(pass_on, df.schema), rows
