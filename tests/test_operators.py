"""Edge cases of single operators, on small hand-made rows.

Every play, track, artist, listener and load in this file is made up for the
test; the JSON records come from the made-up fixtures in ``tests.fixtures``.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from earmark import schemas
from earmark.functions.mood import classify_mood
from earmark.operators import reports as R
from earmark.operators import staging as G
from earmark.sources import pages as P
from tests.fixtures import at, play_record


def test_mood_boundaries(spark):
    cases = [
        (0.6, 0.6, "happy"),
        (0.6, 0.59, "peaceful"),
        (0.39, 0.6, "angry"),
        (0.39, 0.39, "sad"),
        (0.39, 0.4, "neutral"),
        (0.4, 0.9, "neutral"),
        (0.4, 0.1, "neutral"),
        (0.9, None, "neutral"),
        (None, None, "neutral"),
        (0.8, 0.7, "happy"),
        (0.2, 0.3, "sad"),
        (0.2, 0.8, "angry"),
    ]
    df = spark.createDataFrame([(v, e) for v, e, _ in cases], "valence double, energy double")
    got = [r[0] for r in df.select(classify_mood("valence", "energy")).collect()]
    assert got == [m for _, _, m in cases]


def test_two_spellings_of_one_instant_stay_two_plays(spark):
    load = at("2024-01-02T07:00:00Z")
    rows = [
        (1, play_record("2024-01-01T10:00:00Z", "t1"), load, "B"),
        (1, play_record("2024-01-01T10:00:00.000Z", "t1"), load, "B"),
        (1, play_record("2024-01-01T10:00:00Z", "t1"), load, "B"),
    ]
    staged = G.stage_plays(spark.createDataFrame(rows, schemas.RAW_PLAYS))
    assert staged.count() == 2


def test_ties_on_load_time_go_to_greater_batch_then_payload(spark):
    load = at("2024-01-02T07:00:00Z")
    rows = [
        (1, play_record("2024-01-01T10:00:00Z", "t1", popularity=5), load, "A"),
        (1, play_record("2024-01-01T10:00:00Z", "t1", popularity=7), load, "A"),
        (1, play_record("2024-01-01T10:00:00Z", "t1", popularity=9), load, "0"),
    ]
    staged = G.stage_plays(spark.createDataFrame(rows, schemas.RAW_PLAYS))
    assert [r["popularity"] for r in staged.collect()] == [7]


def test_numeric_strings_and_bad_values_never_fail(spark):
    load = at("2024-01-02T07:00:00Z")
    rows = [
        (1, play_record("2024-01-01T10:00:00Z", "t1", duration_ms="228721", explicit=None), load, "A"),
        (1, play_record("not a time", "t2", duration_ms="abc"), load, "A"),
        (1, '{"played_at": "2024-01-01T11:00:00+00:00"}', load, "A"),
        (1, "not json", load, "A"),
    ]
    parsed = G.parse_plays(spark.createDataFrame(rows, schemas.RAW_PLAYS)).collect()
    assert parsed[0]["duration_ms"] == 228721 and parsed[0]["is_explicit"] is None
    assert parsed[1]["played_at"] is None and parsed[1]["duration_ms"] is None
    assert parsed[2]["played_at"] == dt.datetime(2024, 1, 1, 11, 0) and parsed[2]["track_id"] is None
    assert parsed[3]["played_at_text"] is None


def test_tempo_scaling(spark):
    df = spark.createDataFrame(
        [(1, f"a{i}", "n", 10 - i, 1.0, 1, 0.5, 0.5, 0.5, t) for i, t in enumerate([100.0, 220.0, None])],
        "listener_id long, artist_id string, artist_name string, total_plays long, total_minutes double, unique_tracks long, "
        "avg_danceability double, avg_energy double, avg_valence double, avg_tempo double",
    )
    got = [r["tempo_scaled"] for r in R.artist_audio_profile(df).orderBy("rank").collect()]
    assert got == [0.5, 1.0, None]


def test_listening_streaks(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-06", "2024-01-07", "2024-01-09", "2024-01-10", "2024-01-11"]
    df = spark.createDataFrame([(1, at(f"{d}T12:00:00Z")) for d in days], "listener_id long, played_at timestamp")
    r = R.listening_streaks(df).first()
    assert (r["longest_streak"], r["streak_start"], r["streak_end"], r["active_days"]) == (3, dt.date(2024, 1, 5), dt.date(2024, 1, 7), 8)


# History


def _stats(spark, rows):
    # Made-up listener-artist statistics.
    return spark.createDataFrame(
        rows, "listener_id long, artist_id string, artist_name string, total_plays long, unique_tracks long, total_minutes double, avg_energy double"
    )


# Pages and raw logs


def test_flatten_play_defaults(spark):
    # A made-up page: one item with no artists, explicit or popularity, and a null track.
    page = [
        (
            1,
            7,
            dt.datetime(2024, 4, 1, 8, 0, tzinfo=dt.timezone.utc),
            [
                {"played_at": "2024-03-31T10:00:00Z", "track": {"id": "t1", "name": "x", "artists": []}},
                {"played_at": "2024-03-31T11:00:00Z", "track": None},
            ],
            None,
            None,
        )
    ]
    rows = P.play_records(spark.createDataFrame(page, schemas.PLAY_PAGES)).orderBy("item_index").collect()
    first, second = rows
    assert (first["artist_id"], first["artist_ids"], first["artist_names"], first["explicit"], first["popularity"]) == (None, [], [], False, 0)
    assert second["track_id"] is None and second["item_index"] == 1


def test_empty_page_gives_no_rows(spark):
    page = [(1, 7, dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc), [], None, None)]
    assert P.play_records(spark.createDataFrame(page, schemas.PLAY_PAGES)).count() == 0


def test_playlist_entry_positions_skip_null_tracks(spark):
    page = [
        (
            1,
            "p1",
            100,
            3,
            dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc),
            [{"track": {"id": "a"}}, {"track": None}, {"track": {"id": "c"}}],
        )
    ]
    rows = P.playlist_track_records(spark.createDataFrame(page, schemas.PLAYLIST_TRACK_PAGES)).collect()
    assert sorted(r["position"] for r in rows) == [100, 102]
