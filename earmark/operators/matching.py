"""Matching plays of local files, which carry no track id, with tracks of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_GAP_MS = 2000


def _title(name: str) -> Column:
    """A title without white space around it, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", "")), F.lit(""))


def identify_local_plays(plays: DataFrame, most_gap_ms: int = MOST_GAP_MS) -> DataFrame:
    """For every play without a track id: how many tracks it may be, and the one nearest in length.

    A track is a candidate if its title, under any name it ever had, is the same but
    for case and white space around it, and its length is at most ``most_gap_ms``
    away. Lengths are compared within slots of that width and the slots beside them,
    so a title that very many tracks share is not tried against all of them. A local
    file is looked up once, however often it was played.
    """
    slot = F.floor(F.col("duration_ms") / F.lit(most_gap_ms))
    titled = plays.withColumn("_title", _title("track_name"))
    known = titled.where(F.col("track_id").isNotNull() & F.col("_title").isNotNull() & F.col("duration_ms").isNotNull())
    catalogue = known.select("_title", "track_id", F.col("duration_ms").alias("_length"), slot.alias("_slot")).distinct()
    local = titled.where(F.col("track_id").isNull())
    files = local.where(F.col("_title").isNotNull() & F.col("duration_ms").isNotNull()).select("_title", "duration_ms").distinct()
    beside = files.withColumn("_slot", F.explode(F.array(*[slot + step for step in (-1, 0, 1)])))
    gap = F.abs(F.col("duration_ms") - F.col("_length"))
    pairs = beside.join(catalogue, ["_title", "_slot"]).withColumn("length_gap_ms", gap).where(F.col("length_gap_ms") <= most_gap_ms)
    matches = pairs.groupBy("_title", "duration_ms").agg(
        F.count_distinct("track_id").alias("candidates"), F.min(F.struct("length_gap_ms", "track_id")).alias("_best")
    )
    return local.join(matches, ["_title", "duration_ms"], "left").select(
        "listener_id",
        "played_at_text",
        "track_name",
        "duration_ms",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("_best.track_id").alias("matched_track_id"),
        F.col("_best.length_gap_ms").alias("length_gap_ms"),
    )
