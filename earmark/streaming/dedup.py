"""Streaming dedup and enrichment of the raw play log: the first arrival of each play wins.

Unlike batch staging (latest load wins), a stream cannot revise what it has
written. It therefore keeps the smallest (load time, batch id, raw text) of each
play as a running aggregate, and writes the play once no further load of it is
expected: when the watermark, the latest play time minus the allowed delay, has
passed it. That bounds the state. Rows that arrive later still are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earmark import schemas
from earmark.operators.enrich import ENRICHED_FEATURES, PLAY_COLUMNS, enrich_plays
from earmark.operators.staging import PLAY_KEY, parse_plays, parse_plays_with_raw
from earmark.streaming.runner import run_available

STAGED_COLUMNS = [*PLAY_COLUMNS, "loaded_at"]
ENRICHED_COLUMNS = [*STAGED_COLUMNS, *ENRICHED_FEATURES, "mood", "play_date", "play_hour", "play_day_of_week"]
# Types of the columns that hold neither text nor an audio feature.
_TYPES = {
    "listener_id": T.LongType(),
    "played_at": T.TimestampType(),
    "duration_ms": T.LongType(),
    "is_explicit": T.BooleanType(),
    "popularity": T.LongType(),
    "loaded_at": T.TimestampType(),
    "play_date": T.DateType(),
    "play_hour": T.IntegerType(),
    "play_day_of_week": T.IntegerType(),
}


def raw_play_stream(spark: SparkSession, raw_log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of the raw play log, oldest first, as a stream; by default each trigger takes all that are there."""
    reader = spark.readStream.schema(schemas.RAW_PLAYS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(raw_log)


def first_arrivals(raw: DataFrame, delay_days: int = 30) -> DataFrame:
    """The first arriving row of each play in a stream of raw play rows, typed as in staging.

    Plays whose time can't be read are left to batch staging, since no watermark
    ever passes them.
    """
    # The play's own time is part of the key (it follows from its text), so that the watermark can close the group.
    timed = parse_plays_with_raw(raw).withColumn("played_at", F.col("played_at").cast("timestamp")).where(F.col("played_at").isNotNull())
    arrival = F.min(F.struct("loaded_at", "batch_id", "raw_data")).alias("first")
    kept = timed.withWatermark("played_at", f"{delay_days} days").groupBy(*PLAY_KEY, "played_at").agg(arrival)
    return parse_plays(kept.select("listener_id", "first.raw_data", "first.loaded_at", "first.batch_id")).select(*STAGED_COLUMNS)


def stream_dedup_plays(
    spark: SparkSession, raw_log: str, out: str, checkpoint: str, delay_days: int = 30, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Dedup the raw play log incrementally into ``out``; returns a scan of it."""
    run_available(first_arrivals(raw_play_stream(spark, raw_log, max_files_per_trigger), delay_days), out, checkpoint)
    return spark.read.parquet(out).select(*STAGED_COLUMNS)


def enriched_schema() -> T.StructType:
    """Schema of the files that :func:`stream_enrich_plays` writes, for the streams that read them."""
    return T.StructType([T.StructField(c, T.DoubleType() if c in ENRICHED_FEATURES else _TYPES.get(c, T.StringType())) for c in ENRICHED_COLUMNS])


def stream_enrich_plays(
    spark: SparkSession,
    raw_log: str,
    features: DataFrame,
    out: str,
    checkpoint: str,
    delay_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Dedup the raw play log as a stream and join each play to ``features`` (staged, a stored table); returns a scan of ``out``.

    The session and daily streams read ``out``. Plays leave in order of time from
    one trigger to the next, so those streams need hardly any delay of their own.
    """
    plays = first_arrivals(raw_play_stream(spark, raw_log, max_files_per_trigger), delay_days)
    run_available(enrich_plays(plays, features, carry=("loaded_at",)).select(*ENRICHED_COLUMNS), out, checkpoint)
    return spark.read.parquet(out).select(*ENRICHED_COLUMNS)
