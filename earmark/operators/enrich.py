"""Plays joined to their track's latest audio features, with mood and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.functions.mood import classify_mood
from earmark.functions.timecols import time_dimensions

ENRICHED_FEATURES = [
    "danceability",
    "energy",
    "valence",
    "tempo",
    "acousticness",
    "instrumentalness",
    "speechiness",
    "liveness",
    "loudness",
]

PLAY_COLUMNS = [
    "listener_id",
    "played_at_text",
    "played_at",
    "track_id",
    "track_name",
    "duration_ms",
    "is_explicit",
    "popularity",
    "album_id",
    "album_name",
    "artist_id",
    "artist_name",
]


def enrich_plays(plays: DataFrame, features: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Left join staged plays to staged features on track_id.

    ``features`` must be unique per track_id (as staging makes it), so the
    play count is preserved. The join strategy is left to adaptive execution:
    it broadcasts the feature side only when its measured size is under the
    broadcast threshold, and splits skewed track partitions otherwise.
    A NULL track_id matches nothing. ``carry`` names extra staged columns
    (such as loaded_at) to keep.
    """
    f = features.where(F.col("track_id").isNotNull()).select(F.col("track_id").alias("_jk"), *ENRICHED_FEATURES)
    # Plays without a track id match nothing; giving each its own key (which
    # no real id can equal) spreads them over partitions instead of sending
    # them all to the partition of NULL in a sort-merge join.
    unmatched = F.concat(F.lit("\u0000"), F.xxhash64("listener_id", "played_at_text").cast("string"))
    p = plays.select(*PLAY_COLUMNS, *carry).withColumn("_jk", F.coalesce(F.col("track_id"), unmatched))
    joined = p.join(f, on="_jk", how="left").drop("_jk")
    out = joined.withColumn("mood", classify_mood("valence", "energy"))
    out = time_dimensions(out, "played_at")
    return out.select(*PLAY_COLUMNS, *ENRICHED_FEATURES, "mood", "play_date", "play_hour", "play_day_of_week", *carry)


def track_moods(features: DataFrame) -> DataFrame:
    """Mood of every staged track with a track_id."""
    return features.where(F.col("track_id").isNotNull()).select(
        "track_id", "valence", "energy", classify_mood("valence", "energy").alias("mood")
    )
