"""Aggregate expressions shared by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes(duration_ms: str = "duration_ms") -> Column:
    """Summed track length in minutes: integer sum, then a double division.

    NULL when no value is present. Summing integers first keeps the result
    independent of partitioning.
    """
    return F.sum(F.col(duration_ms)).cast("double") / F.lit(60000.0)


def dominant(col: str) -> Column:
    """Most frequent non-NULL value; ties go to the smallest value (byte order)."""
    return F.mode(F.col(col), deterministic=True)
