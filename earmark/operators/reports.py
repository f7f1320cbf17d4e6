"""Listener reports over the marts and staged plays.

Top-k reports rank per listener with ``row_number`` over a total order and
keep ranks up to ``n``; Spark applies the limit per partition before the
shuffle as well, so only candidate rows move.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.functions.aggregates import dominant, minutes
from earmark.functions.timecols import as_utc, utc_instant

LISTENER = ("listener_id",)


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """Rows ranked 1..n per ``keys`` under ``order`` (all rows if fewer).

    With no keys (one listener) this is a take-ordered limit, and only the
    ``n`` kept rows are ranked.
    """
    name = rank_col or "_rank"
    if not keys:
        kept = df.orderBy(*order).limit(n)
        out = kept.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    else:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def listening_timeline(daily: DataFrame, n: int = 90, keys: Sequence[str] = LISTENER) -> DataFrame:
    """The latest ``n`` days with plays per listener (not ``n`` calendar days)."""
    return top_n(daily, keys, [F.col("play_date").desc()], n, rank_col=None)


def timeline_kpis(timeline: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Mean daily minutes, tracks and artists over the timeline, and its day count."""
    return timeline.groupBy(*keys).agg(
        F.avg("total_minutes").alias("avg_minutes_per_day"),
        F.avg("tracks_played").cast("double").alias("avg_tracks_per_day"),
        F.avg("unique_artists").cast("double").alias("avg_artists_per_day"),
        F.count(F.lit(1)).alias("days"),
    )


def _artist_order() -> list[Column]:
    return [F.col("total_plays").desc(), F.col("artist_id").asc_nulls_last(), F.col("artist_name").asc_nulls_last()]


def _track_order() -> list[Column]:
    # play count, id and first play rank; the rest only make ties deterministic.
    return [
        F.col("play_count").desc(),
        F.col("track_id").asc_nulls_last(),
        F.col("first_played_at").asc_nulls_last(),
        F.col("last_played_at").asc_nulls_last(),
        F.col("track_name").asc_nulls_last(),
        F.col("artist_name").asc_nulls_last(),
        F.col("album_name").asc_nulls_last(),
        F.col("duration_ms").asc_nulls_last(),
        F.col("is_explicit").asc_nulls_last(),
        F.col("energy").asc_nulls_last(),
        F.col("valence").asc_nulls_last(),
        F.col("danceability").asc_nulls_last(),
        F.col("tempo").asc_nulls_last(),
        F.col("acousticness").asc_nulls_last(),
        F.col("instrumentalness").asc_nulls_last(),
    ]


def top_artists(artists: DataFrame, n: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Each listener's ``n`` most played artists; a renamed artist may rank twice."""
    ranked = top_n(artists, keys, _artist_order(), n)
    return ranked.select(*keys, "rank", "artist_id", "artist_name", "total_plays", "total_minutes", "unique_tracks")


def artist_audio_profile(artists: DataFrame, n: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Four axes for each top artist; tempo is scaled by 1/200 and capped at 1.

    An artist without tempo gets NULL, not the cap.
    """
    ranked = top_n(artists, keys, _artist_order(), n)
    tempo = F.col("avg_tempo")
    return ranked.select(
        *keys,
        "rank",
        "artist_id",
        "artist_name",
        F.col("avg_danceability").alias("danceability"),
        F.col("avg_energy").alias("energy"),
        F.col("avg_valence").alias("valence"),
        F.when(tempo.isNotNull(), F.least(tempo / F.lit(200.0), F.lit(1.0))).alias("tempo_scaled"),
    )


def top_tracks(tracks: DataFrame, n: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Each listener's ``n`` most played track rows, with mood, energy and valence."""
    ranked = top_n(tracks, keys, _track_order(), n)
    return ranked.select(*keys, "rank", "track_id", "track_name", "artist_name", "play_count", "mood", "energy", "valence")


def track_mood_map(tracks: DataFrame, n: int = 500, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Up to ``n`` tracks per listener with known energy, for an energy/valence scatter."""
    ranked = top_n(tracks.where(F.col("energy").isNotNull()), keys, _track_order(), n, rank_col=None)
    return ranked.select(*keys, "track_id", "track_name", "artist_name", "energy", "valence", "mood", "play_count", "first_played_at")


def recent_sessions(sessions: DataFrame, n: int = 20, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Each listener's ``n`` latest sessions."""
    ranked = top_n(sessions, keys, [F.col("session_start").desc(), F.col("session_id").desc()], n, rank_col=None)
    return ranked.select(*keys, "session_id", "session_start", "tracks_played", "total_minutes", "dominant_mood", "artists")


def library_totals(enriched: DataFrame, sessions: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Headline totals per listener: plays, distinct tracks and artists, hours, sessions."""
    plays = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.count_distinct("artist_id").alias("unique_artists"),
        (F.sum("duration_ms").cast("double") / F.lit(3_600_000.0)).alias("total_hours"),
    )
    counts = sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
    out = plays.join(counts, on=list(keys), how="left")
    return out.select(*keys, "total_plays", "unique_tracks", "unique_artists", "total_hours", F.coalesce("sessions", F.lit(0)).alias("sessions"))


def _period(plays: DataFrame, as_of: dt.datetime | str, days: int) -> DataFrame:
    as_of = as_utc(as_of)
    end = utc_instant(as_of)
    start = utc_instant(as_of - dt.timedelta(days=days))
    return plays.where((F.col("played_at") >= start) & (F.col("played_at") < end))


def top_in_period(
    plays: DataFrame,
    entity: str,
    as_of: dt.datetime | str,
    days: int = 28,
    n: int = 10,
    keys: Sequence[str] = LISTENER,
) -> DataFrame:
    """Top ``n`` artists or tracks per listener in the ``days`` before ``as_of``.

    ``entity`` is 'artist' or 'track'. The name shown is the entity's most
    frequent non-NULL name in the period, ties to the smallest.
    """
    if entity not in ("artist", "track"):
        raise ValueError("entity must be 'artist' or 'track'")
    eid, ename = f"{entity}_id", f"{entity}_name"
    counted = (
        _period(plays, as_of, days)
        .where(F.col(eid).isNotNull())
        .groupBy(*keys, eid)
        .agg(F.count(F.lit(1)).alias("plays"), dominant(ename).alias(ename))
    )
    ranked = top_n(counted, keys, [F.col("plays").desc(), F.col(eid).asc()], n)
    return ranked.select(*keys, "rank", eid, ename, "plays")


def mood_share(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Plays and share of plays per listener and mood."""
    counts = enriched.groupBy(*keys, "mood").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy(*keys))
    return counts.select(*keys, "mood", "plays", (F.col("plays") / total).alias("share"))


def audio_profile(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Play-weighted means of six audio features per listener."""
    cols = ["energy", "danceability", "valence", "acousticness", "speechiness", "instrumentalness"]
    return enriched.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def mood_by_time(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener, weekday (0 = Sunday) and hour: plays, means, dominant mood."""
    return enriched.groupBy(*keys, "play_day_of_week", "play_hour").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("energy").alias("avg_energy"),
        F.avg("valence").alias("avg_valence"),
        dominant("mood").alias("dominant_mood"),
    )


def recent_plays(
    plays: DataFrame,
    after_ms: int | None = None,
    before_ms: int | None = None,
    max_items: int = 500,
    keys: Sequence[str] = LISTENER,
) -> DataFrame:
    """Each listener's newest plays strictly between two epoch-ms cursors, at most ``max_items``."""
    cond = F.lit(True)
    if after_ms is not None:
        cond = cond & (F.col("played_at") > F.timestamp_millis(F.lit(after_ms)))
    if before_ms is not None:
        cond = cond & (F.col("played_at") < F.timestamp_millis(F.lit(before_ms)))
    order = [F.col("played_at").desc(), F.col("track_id").asc_nulls_last(), F.col("played_at_text").asc()]
    ranked = top_n(plays.where(cond), keys, order, max_items)
    return ranked.select(*keys, "rank", "played_at_text", "played_at", "track_id", "track_name", "artist_id", "artist_name", "duration_ms")


def monthly_listening_rollup(plays: DataFrame) -> DataFrame:
    """Plays, minutes and distinct tracks per listener and month, per listener, and overall."""
    month = F.trunc(F.to_date("played_at"), "month").alias("month")
    agg = plays.rollup("listener_id", month).agg(
        F.count(F.lit(1)).alias("plays"),
        minutes().alias("minutes"),
        F.count_distinct("track_id").alias("unique_tracks"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "listener").otherwise("all")
    return agg.select(level.alias("level"), "listener_id", "month", "plays", "minutes", "unique_tracks")


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions with each play count, over all listeners."""
    return sessions.groupBy("tracks_played").agg(F.count(F.lit(1)).alias("sessions")).select(
        "tracks_played", "sessions", (F.col("tracks_played") * F.col("sessions")).alias("plays")
    )


def listening_streaks(plays: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Longest run of consecutive UTC days with plays (earliest wins ties), and active days.

    Works on the distinct (listener, day) set, whose size is bounded by the
    calendar rather than by plays.
    """
    days = plays.where(F.col("played_at").isNotNull()).select(*keys, F.to_date("played_at").alias("d")).distinct()
    w = Window.partitionBy(*keys).orderBy("d")
    islands = days.withColumn("_island", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    runs = islands.groupBy(*keys, "_island").agg(
        F.count(F.lit(1)).alias("longest_streak"), F.min("d").alias("streak_start"), F.max("d").alias("streak_end")
    )
    best = top_n(runs, keys, [F.col("longest_streak").desc(), F.col("streak_start").asc()], 1, rank_col=None)
    active = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("active_days"))
    return best.join(active, on=list(keys)).select(*keys, "longest_streak", "streak_start", "streak_end", "active_days")


def artist_discovery(plays: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and week (Monday start), how many artists were first played."""
    first = plays.where(F.col("artist_id").isNotNull()).groupBy(*keys, "artist_id").agg(F.min("played_at").alias("_first"))
    week = F.to_date(F.date_trunc("week", F.col("_first"))).alias("week_start")
    return first.groupBy(*keys, week).agg(F.count(F.lit(1)).alias("new_artists"))


def listening_clock(enriched: DataFrame, keys: Sequence[str] = LISTENER) -> DataFrame:
    """Per listener and UTC hour of day with plays: plays and their share of the listener's plays."""
    counts = enriched.where(F.col("play_hour").isNotNull()).groupBy(*keys, "play_hour").agg(F.count(F.lit(1)).alias("plays"))
    total = F.sum("plays").over(Window.partitionBy(*keys))
    return counts.select(*keys, "play_hour", "plays", (F.col("plays") / total).alias("share"))
