"""Declared schemas: landed API pages and the JSON records of the raw logs.

Nothing is ever inferred from data; every read names its schema.
"""

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ARTIST_REF = _struct(("id", S), ("name", S))

PLAY_ITEM = _struct(
    ("played_at", S),
    (
        "track",
        _struct(
            ("id", S),
            ("name", S),
            ("uri", S),
            ("duration_ms", L),
            ("explicit", B),
            ("popularity", L),
            ("preview_url", S),
            ("album", _struct(("id", S), ("name", S), ("release_date", S))),
            ("artists", T.ArrayType(ARTIST_REF)),
        ),
    ),
)

PLAY_PAGES = _struct(
    ("page_id", L),
    ("listener_id", L),
    ("fetched_at", T.TimestampType()),
    ("items", T.ArrayType(PLAY_ITEM)),
    ("cursors", _struct(("before", S))),
    ("next", S),
)

FEATURE_ENTRY = _struct(
    ("id", S),
    ("danceability", D),
    ("energy", D),
    ("key", L),
    ("loudness", D),
    ("mode", L),
    ("speechiness", D),
    ("acousticness", D),
    ("instrumentalness", D),
    ("liveness", D),
    ("valence", D),
    ("tempo", D),
    ("duration_ms", L),
    ("time_signature", L),
)

FEATURE_PAGES = _struct(
    ("request_id", L),
    ("fetched_at", T.TimestampType()),
    ("requested_ids", S),
    ("audio_features", T.ArrayType(FEATURE_ENTRY)),
)

PLAYLIST_ITEM = _struct(
    ("id", S),
    ("name", S),
    ("description", S),
    ("owner", _struct(("id", S), ("display_name", S))),
    ("public", B),
    ("collaborative", B),
    ("tracks", _struct(("total", L))),
    ("snapshot_id", S),
)

PLAYLIST_PAGES = _struct(
    ("page_id", L),
    ("listener_id", L),
    ("page_offset", L),
    ("total", L),
    ("fetched_at", T.TimestampType()),
    ("items", T.ArrayType(PLAYLIST_ITEM)),
)

PLAYLIST_TRACK_ITEM = _struct(
    ("added_at", S),
    ("added_by", _struct(("id", S))),
    (
        "track",
        _struct(
            ("id", S),
            ("name", S),
            ("duration_ms", L),
            ("album", _struct(("name", S))),
            ("artists", T.ArrayType(ARTIST_REF)),
        ),
    ),
)

PLAYLIST_TRACK_PAGES = _struct(
    ("page_id", L),
    ("playlist_id", S),
    ("page_offset", L),
    ("total", L),
    ("fetched_at", T.TimestampType()),
    ("items", T.ArrayType(PLAYLIST_TRACK_ITEM)),
)

ARTIST_PROFILES = _struct(
    ("artist_id", S),
    ("name", S),
    ("genres", T.ArrayType(S)),
    ("popularity", L),
    ("followers", L),
    ("extracted_at", S),
)

RAW_PLAYS = _struct(("listener_id", L), ("raw_data", S), ("loaded_at", T.TimestampType()), ("batch_id", S))
RAW_LOG = _struct(("raw_data", S), ("loaded_at", T.TimestampType()), ("batch_id", S))

# Keys of a play record in the raw play log, in the order the loader writes them.
PLAY_RECORD_KEYS = [
    "played_at",
    "track_id",
    "track_name",
    "track_uri",
    "duration_ms",
    "explicit",
    "popularity",
    "album_id",
    "album_name",
    "album_release_date",
    "artist_id",
    "artist_name",
    "artist_ids",
    "artist_names",
    "preview_url",
    "extracted_at",
]

# Keys of an audio-feature record in the raw feature log, in load order.
FEATURE_RECORD_KEYS = [
    "track_id",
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
    "extracted_at",
]

# Every record key read as text; typed casts happen afterwards so that a
# number written as a string still converts and one bad value never fails a row.
PLAY_RECORD_TEXT = T.StructType(
    [T.StructField(k, T.ArrayType(S) if k in ("artist_ids", "artist_names") else S) for k in PLAY_RECORD_KEYS]
)
FEATURE_RECORD_TEXT = T.StructType([T.StructField(k, S) for k in FEATURE_RECORD_KEYS])
