"""Telling rows apart where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.llm.storage import saved
from earmark.session import fresh_dir


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key of a row's id and text that is never null; only rows that repeat both share it."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text", once: bool = False) -> DataFrame:
    """``docs`` without the rows whose keys are in ``dropped``'s only column; with ``once``, one row of each key stays."""
    key = "_row_key"
    while key in docs.columns:  # a column of the caller's keeps its values
        key += "_"
    keyed = docs.withColumn(key, row_key(id_col, text_col))
    kept = keyed.join(dropped.toDF(key), key, "leftanti")
    if once:  # only rows that repeat travel to each other
        folder = fresh_dir(docs.sparkSession, "repeated-rows")
        repeated = saved(keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key), folder)
        kept = kept.join(repeated, key, "leftanti").unionByName(kept.join(repeated, key, "leftsemi").dropDuplicates([key]))
    return kept.select(*docs.columns)
