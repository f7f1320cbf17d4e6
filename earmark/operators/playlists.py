"""Playlists: latest state, latest contents, changes between fetches,
how much of each playlist its listener plays, and its mood mix.

A playlist's contents can be large and one playlist may hold a large share
of all entries, so the latest fetch is found by aggregating (with map-side
partial aggregation) and joining back, not by a window over each playlist.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.history import history_from_snapshots
from earmark.operators.staging import latest_per_key


def latest_playlists(playlists: DataFrame) -> DataFrame:
    """The latest fetched row of each (listener, playlist)."""
    order = [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("item_index").desc()]
    kept = latest_per_key(playlists, ("listener_id", "playlist_id"), order)
    return kept.select(
        "listener_id",
        "playlist_id",
        "fetched_at",
        "name",
        "description",
        "owner_id",
        "owner_name",
        "public",
        "collaborative",
        "total_tracks",
        "snapshot_id",
    )


def _with_fetch_date(rows: DataFrame) -> DataFrame:
    """A fetch is all content pages of a playlist fetched on one UTC date, even if they are empty."""
    return rows.withColumn("fetch_date", F.to_date("fetched_at"))


def latest_playlist_contents(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Entries of each playlist from the latest fetch date of its ``pages``; none if it is empty by then."""
    e = _with_fetch_date(entries)
    latest = _with_fetch_date(pages).groupBy("playlist_id").agg(F.max("fetch_date").alias("fetch_date"))
    kept = e.join(latest, on=["playlist_id", "fetch_date"], how="left_semi")
    return kept.select("playlist_id", "position", "track_id", "track_name", "artist_id", "artist_name", "added_at", "added_by")


def playlist_track_changes(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Tracks added or removed between each playlist's two latest fetches.

    Compares multisets of track ids, so a track listed twice that is now
    listed once counts as removed once; order and position do not matter.
    """
    e = _with_fetch_date(entries)
    dates = _with_fetch_date(pages).select("playlist_id", "fetch_date").distinct()
    ranked = dates.withColumn("_rk", F.row_number().over(Window.partitionBy("playlist_id").orderBy(F.col("fetch_date").desc())))
    pair = ranked.where(F.col("_rk") <= 2)
    with_two = pair.groupBy("playlist_id").agg(F.max("_rk").alias("_n")).where(F.col("_n") == 2).select("playlist_id")
    pair = pair.join(with_two, "playlist_id", "left_semi")
    counts = (
        e.where(F.col("track_id").isNotNull())
        .join(pair, on=["playlist_id", "fetch_date"])
        .groupBy("playlist_id", "track_id")
        .agg(
            F.count_if(F.col("_rk") == 1).alias("_new"),
            F.count_if(F.col("_rk") == 2).alias("_old"),
        )
    )
    diff = F.col("_new") - F.col("_old")
    return counts.where(diff != 0).select(
        "playlist_id",
        "track_id",
        F.when(diff > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(diff).alias("times"),
    )


def playlist_listening_overlap(playlists: DataFrame, contents: DataFrame, plays: DataFrame) -> DataFrame:
    """For each latest playlist: entries, distinct tracks, how many of them its
    listener has played, and that listener's plays of them."""
    per_playlist = contents.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("track_id").alias("distinct_tracks")
    )
    tracks = contents.select("playlist_id", "track_id").where(F.col("track_id").isNotNull()).distinct()
    listened = plays.where(F.col("track_id").isNotNull()).groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("_plays"))
    owned = playlists.select("listener_id", "playlist_id")
    matched = (
        owned.join(tracks, "playlist_id")
        .join(listened, ["listener_id", "track_id"])
        .groupBy("listener_id", "playlist_id")
        .agg(F.count(F.lit(1)).alias("played_tracks"), F.sum("_plays").alias("plays"))
    )
    out = owned.join(per_playlist, "playlist_id", "left").join(matched, ["listener_id", "playlist_id"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "listener_id",
        "playlist_id",
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("distinct_tracks", zero).alias("distinct_tracks"),
        F.coalesce("played_tracks", zero).alias("played_tracks"),
        F.coalesce("plays", zero).alias("plays"),
    )


def playlist_mood_profile(contents: DataFrame, moods: DataFrame) -> DataFrame:
    """Entries and share of entries per playlist and mood ('neutral' without features)."""
    m = moods.select("track_id", "mood")
    tagged = contents.join(m, "track_id", "left").withColumn("mood", F.coalesce("mood", F.lit("neutral")))
    counts = tagged.groupBy("playlist_id", "mood").agg(F.count(F.lit(1)).alias("entries"))
    total = F.sum("entries").over(Window.partitionBy("playlist_id"))
    return counts.select("playlist_id", "mood", "entries", (F.col("entries") / total).alias("share"))


PLAYLIST_WATCHED = ("name", "description", "owner_name", "public", "collaborative", "total_tracks", "snapshot_id")


def playlist_history(playlists: DataFrame) -> DataFrame:
    """Type 2 history of each listener's playlists across fetch dates.

    Each UTC fetch date is a snapshot (the latest row of the day per
    listener and playlist); a new version opens when a watched attribute
    changes, including the snapshot id, which changes with the contents.
    """
    daily = latest_per_key(
        playlists.withColumn("snapshot_at", F.to_timestamp(F.to_date("fetched_at"))),
        ("listener_id", "playlist_id", "snapshot_at"),
        [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("item_index").desc()],
    ).select("listener_id", "playlist_id", "owner_id", *PLAYLIST_WATCHED, "snapshot_at")
    return history_from_snapshots(daily, ("listener_id", "playlist_id"), PLAYLIST_WATCHED)


# How many of a listener's playlists and tracks one task compares with each other, and numbers that it holds in a table.
PLAYLISTS_AT_ONCE, TRACKS_AT_ONCE, CELLS = 512, 32_768, 1 << 22
SUGGESTED = pa.schema(
    {"listener_id": pa.int64(), "playlist_id": pa.string(), "track_id": pa.string(), "shared_sessions": pa.int64(), "score": pa.float64()}
)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The row of each list element, and the elements."""
    lists = lists.combine_chunks()
    return np.asarray(pc.list_parent_indices(lists)), pc.list_flatten(lists)


def _best_together(playlists: pa.Table, tracks: pa.Table, n: int) -> pa.Table:
    """The ``n`` best of ``tracks`` for each of one listener's ``playlists``."""
    tracks = tracks.sort_by("track_id")
    row, played = _flat(playlists["sessions"])
    sessions, column = np.unique(np.asarray(played), return_inverse=True)
    in_session = np.zeros((playlists.num_rows, len(sessions)), "f4")
    in_session[row, column] = 1
    of_playlist, of_track = (np.asarray(pc.list_value_length(t["sessions"])).astype("f8") for t in (playlists, tracks))
    owner, owned = _flat(playlists["own"])
    owned = np.asarray(pc.fill_null(pc.index_in(owned, value_set=tracks["track_id"].combine_chunks()), -1))
    track, played = _flat(tracks["sessions"])
    played = np.asarray(played)
    column = np.minimum(np.searchsorted(sessions, played), len(sessions) - 1)
    track, column = track[sessions[column] == played], column[sessions[column] == played]
    step, found = max(1, CELLS // max(in_session.shape)), []
    for start in range(0, tracks.num_rows, step):
        end = min(start + step, tracks.num_rows)
        block = np.zeros((end - start, len(sessions)), "f4")
        inside = slice(*np.searchsorted(track, (start, end)))
        block[track[inside] - start, column[inside]] = 1
        shared = (in_session @ block.T).astype("f8")
        mine = (owned >= start) & (owned < end)
        shared[owner[mine], owned[mine] - start] = 0
        score = shared / (of_playlist[:, None] + of_track[None, start:end] - shared)
        k = min(n, end - start)
        least = np.partition(score, -k, axis=1)[:, -k, None]
        above, level = score > least, score == least
        best = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))
        p, t = np.nonzero(best & (shared > 0))
        found.append((p, t + start, shared[p, t], score[p, t]))
    p, t, shared, score = (np.concatenate(part) for part in zip(*found))
    columns = [playlists["listener_id"].take(p), playlists["playlist_id"].take(p), tracks["track_id"].take(t), shared.astype("i8"), score]
    return pa.table(columns, names=["listener_id", "playlist_id", "track_id", "shared_sessions", "score"])


def playlist_suggestions(playlists: DataFrame, contents: DataFrame, sessionized: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tracks that each playlist's listener tends to play together with it but hasn't added.

    A playlist is played in the sessions that hold any of its tracks. A track's
    score is the number of sessions that it shares with the playlist, divided by the
    number of sessions in which either is played. Ties go to the smallest track id.

    A listener can have many playlists and very many tracks. Blocks of both are
    compared within tasks, which pass on only the best tracks of each playlist.
    """
    playlist, blocks = ["listener_id", "playlist_id"], ["listener_id", "_p", "_t"]
    own = playlists.select(*playlist).join(contents.select("playlist_id", "track_id").distinct(), "playlist_id")
    played = sessionized.where(F.col("track_id").isNotNull()).join(playlists.select("listener_id").distinct(), "listener_id", "left_semi")
    tracks = played.groupBy("listener_id", "track_id").agg(F.collect_set("session_id").alias("sessions")).checkpoint()
    known = own.join(tracks, ["listener_id", "track_id"]).select(*playlist, "track_id", F.explode("sessions").alias("session_id"))
    known = known.groupBy(*playlist).agg(F.collect_set("session_id").alias("sessions"), F.collect_set("track_id").alias("own")).checkpoint()
    parts = known.groupBy("listener_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(PLAYLISTS_AT_ONCE)).alias("_np"))
    parts = parts.join(tracks.groupBy("listener_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(TRACKS_AT_ONCE)).alias("_nt")), "listener_id").checkpoint()

    def block(item: str, count: str) -> Column:
        return F.pmod(F.xxhash64(item), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - F.lit(1)))

    left = known.join(parts, "listener_id").select(*playlist, "sessions", "own", block("playlist_id", "_np").alias("_p"), every("_nt").alias("_t"))
    right = tracks.join(parts, "listener_id").select("listener_id", "track_id", "sessions", block("track_id", "_nt").alias("_t"), every("_np").alias("_p"))

    def best(some_playlists: pa.Table, some_tracks: pa.Table) -> pa.Table:
        if not some_playlists.num_rows or not some_tracks.num_rows:
            return SUGGESTED.empty_table()
        return _best_together(some_playlists, some_tracks, n).cast(SUGGESTED)

    scored = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(
        best, "listener_id long, playlist_id string, track_id string, shared_sessions long, score double"
    )
    place = F.row_number().over(Window.partitionBy(*playlist).orderBy(F.desc("score"), "track_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= n).select(*playlist, "rank", "track_id", "shared_sessions", "score")
