"""Typed, deduplicated views of the raw play and audio-feature logs.

The raw logs are append-only and loads overlap, so staging casts each JSON
record once and keeps only the latest load of each play or track. The casts
never fail: a missing key, a JSON null or an unparseable value gives NULL,
and a number written as a string converts to that number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.schemas import FEATURE_RECORD_TEXT, PLAY_RECORD_TEXT

PLAY_KEY = ("listener_id", "played_at_text", "track_id")

PARSED_PLAY_COLUMNS = [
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
    "loaded_at",
    "batch_id",
]

FEATURE_COLUMNS = [
    "track_id",
    "danceability",
    "energy",
    "musical_key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
]


def _text(c: str) -> Column:
    return F.col(f"_r.{c}")


def _whole(c: str) -> Column:
    """A whole number from any numeric text, such as ``50``, ``50.0`` or ``5e1``."""
    return F.round(_text(c).try_cast("decimal(38,6)")).try_cast("bigint")


def _play_columns() -> dict[str, Column]:
    """Typed columns of a play record parsed into ``_r``."""
    return {
        "played_at_text": _text("played_at"),
        "played_at": _text("played_at").try_cast("timestamp"),
        "track_id": _text("track_id"),
        "track_name": _text("track_name"),
        "duration_ms": _whole("duration_ms"),
        "is_explicit": _text("explicit").try_cast("boolean"),
        "popularity": _whole("popularity"),
        "album_id": _text("album_id"),
        "album_name": _text("album_name"),
        "artist_id": _text("artist_id"),
        "artist_name": _text("artist_name"),
    }


def parse_plays(raw: DataFrame) -> DataFrame:
    """One typed row per raw play row, repeats included.

    ``played_at_text`` keeps the text as loaded (the dedup key);
    ``played_at`` is the instant it denotes. listener_id, loaded_at and
    batch_id are copied.
    """
    return parse_plays_with_raw(raw).drop("raw_data")


def parse_play_artist_ids(raw: DataFrame) -> DataFrame:
    """The ``artist_ids`` array of each raw play record (all credited artists)."""
    return raw.select(F.from_json(F.col("raw_data"), PLAY_RECORD_TEXT).getField("artist_ids").alias("artist_ids"))


def parse_audio_features(raw: DataFrame, keep: Sequence[str] = ("loaded_at", "batch_id")) -> DataFrame:
    """One typed row per raw feature row; ``key`` becomes ``musical_key``.

    The record's own duration_ms and extracted_at are dropped.
    """
    r = raw.select(*keep, F.from_json(F.col("raw_data"), FEATURE_RECORD_TEXT).alias("_r"))
    doubles = ["danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]
    cols = {"track_id": _text("track_id")}
    for c in doubles:
        cols[c] = _text(c).try_cast("double")
    cols["musical_key"] = _whole("key")
    cols["mode"] = _whole("mode")
    cols["time_signature"] = _whole("time_signature")
    return r.select(*[cols[c].alias(c) for c in FEATURE_COLUMNS], *keep)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (a NULL key is a value).

    Planned as a window with a group limit, which Spark also applies before the
    shuffle, so repeated loads of one key collapse map-side and a hot key
    never ships all its rows to one task.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_superseded(parsed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``superseded_at``: when the next newer load of the same key was loaded (NULL for the latest).

    ``parsed`` holds the load columns and the raw text, which this drops.
    """
    newer = F.lag("loaded_at").over(Window.partitionBy(*key).orderBy(*latest_load()))
    return parsed.withColumn("superseded_at", newer).drop("batch_id", "raw_data")


def latest_as_of(loads: DataFrame, cutoff: Column) -> DataFrame:
    """The latest load of each key among those loaded by ``cutoff``, from :func:`with_superseded`."""
    newest = F.col("superseded_at").isNull() | (F.col("superseded_at") > cutoff)
    return loads.where((F.col("loaded_at") <= cutoff) & newest).drop("superseded_at")


def latest_load() -> list[Column]:
    """Newest load first: greatest loaded_at, then batch_id, then raw text bytes."""
    return [F.col("loaded_at").desc(), F.col("batch_id").desc(), F.col("raw_data").desc()]


def stage_plays(raw: DataFrame) -> DataFrame:
    """Latest load of each play, keyed by (listener_id, played_at text, track_id).

    Ties on loaded_at go to the greatest batch_id, then the greatest raw text
    (byte order), so exact repeats collapse to one row and reloading a batch
    changes nothing. Two spellings of one instant stay two plays.
    """
    return stage_parsed_plays(parse_plays_with_raw(raw))


def stage_parsed_plays(parsed: DataFrame) -> DataFrame:
    """:func:`stage_plays` over rows already parsed by :func:`parse_plays_with_raw`."""
    # played_at follows from its text. As part of the key it lets Spark move a filter on the period below the dedup.
    return latest_per_key(parsed, (*PLAY_KEY, "played_at"), latest_load()).select(*[c for c in PARSED_PLAY_COLUMNS if c != "batch_id"])


def parse_plays_with_raw(raw: DataFrame) -> DataFrame:
    """:func:`parse_plays` plus the raw record text, for tie-breaking."""
    loaded = ("loaded_at", "batch_id", "raw_data")
    r = raw.select("listener_id", *loaded, F.from_json(F.col("raw_data"), PLAY_RECORD_TEXT).alias("_r"))
    return r.select("listener_id", *[column.alias(name) for name, column in _play_columns().items()], *loaded)


def stage_audio_features(raw: DataFrame) -> DataFrame:
    """Latest load per track_id (NULL is one value), ties as in :func:`stage_plays`."""
    return stage_parsed_features(parse_audio_features(raw, keep=("loaded_at", "batch_id", "raw_data")))


def stage_parsed_features(parsed: DataFrame) -> DataFrame:
    """:func:`stage_audio_features` over rows parsed with their load columns and raw text."""
    kept = latest_per_key(parsed, ("track_id",), latest_load())
    return kept.select(*FEATURE_COLUMNS, "loaded_at")
