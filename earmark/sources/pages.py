"""Flatten landed API pages into flat typed rows.

Pages arrive as nested structs (one row per fetched page). Each function
explodes the page's array with its position, so every output row can be
traced to (page, index), and reads nested fields NULL-safely: a NULL
track, album, owner or artist list gives NULL fields instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with microseconds and a '+00:00' offset (UTC session)."""
    return F.date_format(ts, ISO_UTC)


def _first_artist(artists: Column) -> Column:
    # get() is NULL-safe past the end of the array, unlike [0] under ANSI mode.
    return F.get(artists, 0)


def play_records(pages: DataFrame, extracted_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """One flat play record per item of each recently-played page.

    Columns: page_id, item_index, listener_id, then the sixteen record
    fields. ``explicit`` defaults to false and ``popularity`` to 0; the first
    credited artist is primary (NULL if none) and all credited artists are
    kept in two arrays (empty if none). ``keep`` names further page columns
    to put at the end.
    """
    ex = extracted_at if extracted_at is not None else iso_text(F.col("fetched_at"))
    items = pages.select(
        "page_id",
        "listener_id",
        *keep,
        ex.alias("_extracted_at"),
        F.posexplode("items").alias("item_index", "item"),
    )
    t = F.col("item.track")
    artists = F.coalesce(t.getField("artists"), F.array())
    first = _first_artist(artists)
    return items.select(
        "page_id",
        F.col("item_index").cast("int").alias("item_index"),
        "listener_id",
        F.col("item.played_at").alias("played_at"),
        t.getField("id").alias("track_id"),
        t.getField("name").alias("track_name"),
        t.getField("uri").alias("track_uri"),
        t.getField("duration_ms").alias("duration_ms"),
        F.coalesce(t.getField("explicit"), F.lit(False)).alias("explicit"),
        F.coalesce(t.getField("popularity"), F.lit(0).cast("bigint")).alias("popularity"),
        t.getField("album").getField("id").alias("album_id"),
        t.getField("album").getField("name").alias("album_name"),
        t.getField("album").getField("release_date").alias("album_release_date"),
        first.getField("id").alias("artist_id"),
        first.getField("name").alias("artist_name"),
        F.transform(artists, lambda a: a.getField("id")).alias("artist_ids"),
        F.transform(artists, lambda a: a.getField("name")).alias("artist_names"),
        t.getField("preview_url").alias("preview_url"),
        F.col("_extracted_at").alias("extracted_at"),
        *keep,
    )


FEATURE_FIELDS = [
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
]


def feature_records(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL entry of each audio-feature response; ``id`` becomes ``track_id``.

    ``entry_index`` counts NULL entries too, so it is the position in the response.
    ``keep`` names further page columns to put at the end.
    """
    entries = pages.select("request_id", *keep, F.posexplode("audio_features").alias("entry_index", "e"))
    return entries.where(F.col("e").isNotNull()).select(
        "request_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        F.col("e.id").alias("track_id"),
        *[F.col(f"e.{c}").alias(c) for c in FEATURE_FIELDS],
        *keep,
    )


def playlist_records(pages: DataFrame) -> DataFrame:
    """One row per playlist of each playlist list page, with the documented defaults.

    Missing description or owner name is ''; missing flags are false.
    """
    items = pages.select("page_id", "listener_id", "fetched_at", F.posexplode("items").alias("item_index", "p"))
    p = F.col("p")
    return items.select(
        "page_id",
        F.col("item_index").cast("int").alias("item_index"),
        "listener_id",
        "fetched_at",
        p.getField("id").alias("playlist_id"),
        p.getField("name").alias("name"),
        F.coalesce(p.getField("description"), F.lit("")).alias("description"),
        p.getField("owner").getField("id").alias("owner_id"),
        F.coalesce(p.getField("owner").getField("display_name"), F.lit("")).alias("owner_name"),
        F.coalesce(p.getField("public"), F.lit(False)).alias("public"),
        F.coalesce(p.getField("collaborative"), F.lit(False)).alias("collaborative"),
        p.getField("tracks").getField("total").alias("total_tracks"),
        p.getField("snapshot_id").alias("snapshot_id"),
    )


def playlist_track_records(pages: DataFrame) -> DataFrame:
    """One row per playlist entry that has a track id, with its position.

    ``position`` is the page offset plus the entry's index; skipped entries
    (no track or no id) still use their position.
    """
    items = pages.select(
        "page_id", "playlist_id", "page_offset", "fetched_at", F.posexplode("items").alias("idx", "it")
    )
    t = F.col("it.track")
    first = _first_artist(F.coalesce(t.getField("artists"), F.array()))
    return items.where(t.isNotNull() & t.getField("id").isNotNull()).select(
        "page_id",
        "playlist_id",
        (F.col("page_offset") + F.col("idx")).cast("bigint").alias("position"),
        "fetched_at",
        t.getField("id").alias("track_id"),
        t.getField("name").alias("track_name"),
        first.getField("id").alias("artist_id"),
        first.getField("name").alias("artist_name"),
        t.getField("album").getField("name").alias("album_name"),
        t.getField("duration_ms").alias("duration_ms"),
        F.col("it.added_at").alias("added_at"),
        F.col("it.added_by.id").alias("added_by"),
    )
