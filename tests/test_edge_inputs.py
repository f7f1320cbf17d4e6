"""Inputs that the landed test tables do not hold: unreadable times, emptied playlists, repeated loads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from earmark.operators import audit, graph, matching, playlists, quarantine, skips, staging
from earmark.schemas import PLAY_RECORD_TEXT
from tests.fixtures import play_record

PLAYS = "listener_id long, played_at timestamp, track_id string, played_at_text string"


def test_an_emptied_playlist_has_no_contents_and_its_tracks_count_as_removed(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    pages = spark.createDataFrame([("p", old), ("p", new)], "playlist_id string, fetched_at timestamp")
    entries = spark.createDataFrame(
        [("p", old, 0, "t", "T", "a", "A", None, None)],
        "playlist_id string, fetched_at timestamp, position long, track_id string, track_name string, artist_id string, artist_name string, added_at string, added_by string",
    )
    assert playlists.latest_playlist_contents(entries, pages).count() == 0
    assert [(r.track_id, r.change) for r in playlists.playlist_track_changes(entries, pages).collect()] == [("t", "removed")]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    labels = graph.connected_components(spark.range(202).withColumnRenamed("id", "node"), edges)
    assert {tuple(r) for r in labels.groupBy("label").count().collect()} == {(0, 201), (201, 1)}


def test_whole_numbers_are_read_from_any_numeric_text(spark):
    record = json.dumps({"track_id": "t", "duration_ms": "228721.0", "popularity": 50.0})
    row = staging.parse_plays(spark.createDataFrame([(1, record, None, "b")], "listener_id long, raw_data string, loaded_at timestamp, batch_id string")).first()
    assert (row.duration_ms, row.popularity) == (228721, 50)


def test_planted_losses_are_found_on_both_sides(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 10, minute, tzinfo=dt.timezone.utc)
    schema = "listener_id long, played_at timestamp, track_id string"
    landed = [(1, at(0), "a"), (1, at(0), "a"), (1, at(5), None), (1, at(9), "lost"), (1, at(20), "z"), (1, None, "a")]
    logged = [(1, at(0), "a"), (1, at(5), None), (1, at(7), "extra"), (1, at(20), "z"), (1, at(30), "outside"), (2, at(5), "other listener")]
    found = audit.reconcile_plays(spark.createDataFrame(landed, schema), spark.createDataFrame(logged, schema)).collect()
    assert sorted((r.track_id, r.missing_from) for r in found) == [("extra", "pages"), ("lost", "log")]
    assert all(r.listener_id == 1 for r in found)


def test_a_skip_starts_before_the_track_could_end(spark):
    at = lambda second: dt.datetime(2024, 1, 1, 9, 59, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    rows = [(1, at(0), "a", 60_000), (1, at(0), "a", None), (1, at(60), None, 10_000), (1, at(61), "a", 60_000), (1, at(61), "b", 1000), (1, at(100), "a", None), (1, at(9000), "b", 5)]
    rates = skips.track_skip_rates(spark.createDataFrame(rows, "listener_id long, played_at timestamp, track_id string, duration_ms long"))
    assert sorted(map(tuple, rates.collect())) == [("a", 2, 1, 0.5), ("b", 1, 0, 0.0)]


def test_local_files_match_the_nearest_track_of_their_title(spark):
    schema = "listener_id long, played_at_text string, track_id string, track_name string, duration_ms long"
    tracks = [(1, "t", "b", "Song", 10_000), (1, "t", "a", " song", 14_000), (1, "t", "c", "SONG ", 14_001), (1, "t", "d", "Other", 12_000), (1, "t", "e", " ", 12_000)]
    local = [(1, "x", None, "song\t", 12_000), (1, "y", None, " ", 12_000), (2, "z", None, "Song", None), (2, "w", None, "Song", 13_999)]
    found = matching.identify_local_plays(spark.createDataFrame(tracks + local, schema)).collect()
    assert {r.played_at_text: tuple(r)[4:] for r in found} == {"x": (2, "a", 2000), "y": (0, None, None), "z": (0, None, None), "w": (2, "a", 1)}


def test_unreadable_records_are_set_aside_with_a_reason(spark):
    # Deliberately broken records, made up for this test.
    good = json.loads(play_record("2024-01-01T10:00:00Z", "t1"))
    cases = [
        (good, None),
        (good | {"duration_ms": "228721.0", "explicit": "true", "popularity": None}, None),
        ({}, None),
        (good | {"duration_ms": []}, "duration_ms is not a number"),
        (good | {"explicit": "maybe"}, "explicit is not a boolean"),
        (good | {"played_at": "2024-01-01"}, "played_at is not a time"),
        (good | {"track_name": ["any"]}, None),
    ]
    texts = [(json.dumps(record), reason) for record, reason in cases]
    texts += [(json.dumps(good)[:-1], quarantine.NO_OBJECT), ("[1]", quarantine.NO_OBJECT), ("", quarantine.NO_OBJECT), (None, quarantine.NO_OBJECT)]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "i int, raw_data string")
    found = quarantine.check_records(rows, PLAY_RECORD_TEXT, quarantine.PLAY_FIELDS).collect()
    assert {r.i: r.reason for r in found} == {i: reason for i, (_, reason) in enumerate(texts)}
