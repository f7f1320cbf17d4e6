"""Exact deduplication by progressive refinement.

Copies are found in three rounds, each over what the round before could not
tell apart: texts of equal length, then of equal length and equal opening, then
of equal SHA-256. Only documents that still have a possible twin after the
first two rounds are read in full. Every count is a partial aggregate, so one
text repeated in a third of all rows moves a few counters, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark.llm.rows import row_key, without

OPENING_CHARS = 64


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", opening: int = OPENING_CHARS) -> DataFrame:
    """Groups of two or more equal texts: text_sha256, keep_id (largest id) and group_size.

    Nulls count as empty texts and upper and lower case differ. An empty table
    has no groups. Repeated rows count each; a null id never stays unless all are null.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.octet_length(text).alias("_bytes"))
    repeated = F.col("_n") > 1
    lengths = read.groupBy("_bytes").agg(F.count(F.lit(1)).alias("_n")).where(repeated).select("_bytes")
    opened = read.select("_bytes", F.xxhash64(F.substring("_text", 1, opening)).alias("_opening"))
    openings = (
        opened.groupBy("_bytes", "_opening").agg(F.count(F.lit(1)).alias("_n")).where(repeated)
        .join(lengths, "_bytes", "leftsemi").select("_bytes", "_opening")
    )
    in_full = read.withColumn("_opening", F.xxhash64(F.substring("_text", 1, opening))).join(openings, ["_bytes", "_opening"], "leftsemi")
    return (
        in_full.select("_id", F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"))
        .groupBy("text_sha256")
        .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
    )


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which equal text stays, the group's size and the text's SHA-256."""
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    every = docs.select(F.col(id_col).alias("doc_id"), digest.alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return every.join(copy_groups(docs, id_col, text_col), "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and one row (of the largest id) of each group of equal texts."""
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    every = docs.select(F.col(id_col).alias("_id"), digest.alias("text_sha256"), row_key(id_col, text_col).alias("_key"))
    copies = every.join(copy_groups(docs, id_col, text_col), "text_sha256").where(~F.col("_id").eqNullSafe(F.col("keep_id")))
    return without(docs, copies.select("_key"), id_col, text_col, once=True)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of identical texts in ``documents`` stays."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
