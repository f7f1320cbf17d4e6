"""Skipped tracks: plays that were cut short by the listener's next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Plays are ordered within stretches of an hour, so that a busy listener's are spread over tasks.
STRETCH_SECONDS = 3600


def next_play_times(plays: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Each listener's distinct plays with ``next_at``, the start of their next play at a strictly later time.

    A play is a distinct (listener_id, played_at, track_id) with the greatest length
    known for it. Within a stretch of time the next play is the following row; after
    a stretch's last play it is the first one of the listener's next stretch with
    plays. Only that summary of stretches is ordered per listener.
    """
    timed = plays.where(F.col("played_at").isNotNull())
    distinct = timed.groupBy("listener_id", "played_at", "track_id").agg(F.max("duration_ms").alias("duration_ms"))
    moments = distinct.groupBy("listener_id", "played_at").agg(F.collect_list(F.struct("track_id", "duration_ms")).alias("_tracks"))
    stretch = F.floor(F.unix_seconds("played_at") / F.lit(stretch_seconds))
    moments = moments.withColumn("_stretch", stretch).checkpoint()
    firsts = moments.groupBy("listener_id", "_stretch").agg(F.min("played_at").alias("_first"))
    firsts = firsts.withColumn("_after", F.lead("_first").over(Window.partitionBy("listener_id").orderBy("_stretch"))).drop("_first")
    within = F.lead("played_at").over(Window.partitionBy("listener_id", "_stretch").orderBy("played_at"))
    joined = moments.withColumn("_within", within).join(firsts, ["listener_id", "_stretch"])
    return joined.select("listener_id", "played_at", F.coalesce("_within", "_after").alias("next_at"), F.inline("_tracks"))


def track_skip_rates(plays: DataFrame) -> DataFrame:
    """Per track, over all listeners: plays, how many were skipped, and their share.

    A play is skipped if the next one starts before the track could have ended. Plays
    without a track id, a length or a next play do not count.
    """
    counted = next_play_times(plays).where(F.col("track_id").isNotNull() & F.col("duration_ms").isNotNull() & F.col("next_at").isNotNull())
    skipped = F.unix_micros("next_at") < F.unix_micros("played_at") + F.col("duration_ms") * 1000
    rates = counted.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"), F.count_if(skipped).alias("skips"))
    return rates.withColumn("skip_rate", F.col("skips") / F.col("plays"))
