"""Sessions and daily totals over a stream of enriched plays.

Sessions use session windows on the minute-truncated play time, so two
plays fall into one session exactly when at most ``gap`` minute boundaries
separate them (the batch rule). Days are one-day tumbling windows (UTC).
Both run in append mode: a window is emitted once the watermark (latest
play time minus the allowed delay) has passed its end, and never revised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earmark.functions.aggregates import minutes
from earmark.streaming.runner import run_available

LISTENER = ("listener_id",)


def session_totals(enriched: DataFrame, delay_days: int = 30, gap_minutes: int = 30, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Closed sessions of a stream of enriched plays, keyed by (listener, session_start)."""
    s = enriched.withColumn("_minute", F.date_trunc("minute", F.col("played_at").cast("timestamp")))
    s = s.withWatermark("_minute", f"{delay_days} days")
    agg = s.groupBy(*keys, F.session_window("_minute", f"{gap_minutes} minutes").alias("_session")).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("tracks_played"),
        minutes().alias("total_minutes"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"),
    )
    return agg.select(*keys, "session_start", "session_end", "tracks_played", "total_minutes", "avg_energy", "avg_valence")


def daily_totals(enriched: DataFrame, delay_days: int = 30, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Closed UTC days of a stream of enriched plays.

    Distinct counts use the size of a per-day set: a listener's day is small,
    and exact distinct aggregates are not supported on streams.
    """
    s = enriched.withColumn("_t", F.col("played_at").cast("timestamp")).withWatermark("_t", f"{delay_days} days")
    agg = s.groupBy(*keys, F.window("_t", "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("tracks_played"),
        F.size(F.collect_set("track_id")).cast("bigint").alias("unique_tracks"),
        F.size(F.collect_set("artist_id")).cast("bigint").alias("unique_artists"),
        minutes().alias("total_minutes"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"),
    )
    return agg.select(
        *keys,
        F.to_date(F.col("_day.start")).alias("play_date"),
        "tracks_played",
        "unique_tracks",
        "unique_artists",
        "total_minutes",
        "avg_energy",
        "avg_valence",
    )


def enriched_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of enriched plays under ``folder``, oldest first, as a stream; by default each trigger takes all that are there."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_sessions(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    delay_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incremental closed sessions into ``out``; returns a scan of it."""
    run_available(session_totals(enriched_stream(spark, folder, schema, max_files_per_trigger), delay_days), out, checkpoint)
    return spark.read.parquet(out)


def stream_daily(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    out: str,
    checkpoint: str,
    delay_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Incremental closed days into ``out``; returns a scan of it."""
    run_available(daily_totals(enriched_stream(spark, folder, schema, max_files_per_trigger), delay_days), out, checkpoint)
    return spark.read.parquet(out)
