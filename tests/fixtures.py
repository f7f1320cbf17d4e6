"""Small made-up play and feature logs for unit tests (invented values, not real listening data)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from earmark import schemas

UTC = dt.timezone.utc

TRACKS = {
    # track_id: (artist_id, artist_name, duration_ms, valence, energy)
    "t1": ("a1", "Ada", 180000, 0.8, 0.7),
    "t2": ("a1", "Ada", 240000, 0.2, 0.3),
    "t3": ("a2", "Bo", 120000, 0.2, 0.8),
    "t4": (None, None, 60000, None, None),
}

PLAYS = [
    "2024-01-01T10:00:00Z t3",
    "2024-01-01T10:04:00Z t1",
    "2024-01-01T10:08:00Z t1",
    "2024-01-01T11:00:00Z t2",
    "2024-01-01T11:30:59Z t1",
    "2024-01-01T12:01:00Z t4",
    "2024-01-01T23:50:00Z t3",
    "2024-01-02T00:10:00Z t2",
]


def play_record(played_at: str, track: str, popularity: int = 50, **overrides) -> str:
    artist_id, artist_name, duration, _, _ = TRACKS[track]
    rec = {
        "played_at": played_at,
        "track_id": track,
        "track_name": track.upper(),
        "track_uri": f"music:track:{track}",
        "duration_ms": duration,
        "explicit": False,
        "popularity": popularity,
        "album_id": "al1",
        "album_name": "Album",
        "album_release_date": "2020",
        "artist_id": artist_id,
        "artist_name": artist_name,
        "artist_ids": [artist_id] if artist_id else [],
        "artist_names": [artist_name] if artist_name else [],
        "preview_url": None,
        "extracted_at": "2024-01-03T07:00:00+00:00",
    }
    rec.update(overrides)
    return json.dumps(rec)


def feature_record(track: str, valence, energy, tempo: float = 120.0) -> str:
    return json.dumps(
        {
            "track_id": track,
            "danceability": 0.5,
            "energy": energy,
            "key": 1,
            "loudness": -5.0,
            "mode": 1,
            "speechiness": 0.1,
            "acousticness": 0.2,
            "instrumentalness": 0.0,
            "liveness": 0.1,
            "valence": valence,
            "tempo": tempo,
            "duration_ms": TRACKS[track][2],
            "time_signature": 4,
            "extracted_at": "2024-01-03T07:00:00+00:00",
        }
    )


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def golden_logs(spark: SparkSession, listener_id: int = 1, loaded_at: str = "2024-01-03T07:00:00Z"):
    """The golden play and feature logs: eight plays, one loaded twice, one stale feature load."""
    load = at(loaded_at)
    plays = []
    for i, p in enumerate(PLAYS):
        played_at, track = p.split()
        if i == 2:
            plays.append((listener_id, play_record(played_at, track, popularity=10), load - dt.timedelta(days=1), "LISTENING_HISTORY_20240102_070000"))
            plays.append((listener_id, play_record(played_at, track, popularity=20), load, "LISTENING_HISTORY_20240103_070000"))
        else:
            plays.append((listener_id, play_record(played_at, track), load, "LISTENING_HISTORY_20240103_070000"))
    features = [
        (feature_record("t2", 0.5, 0.5), load - dt.timedelta(days=1), "AUDIO_FEATURES_20240102_070000"),
    ]
    for t, (_, _, _, v, e) in TRACKS.items():
        if v is not None:
            features.append((feature_record(t, v, e), load, "AUDIO_FEATURES_20240103_070000"))
    return (
        spark.createDataFrame(plays, schemas.RAW_PLAYS),
        spark.createDataFrame(features, schemas.RAW_LOG),
    )
