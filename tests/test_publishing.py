"""Tables that are published together, reruns, and requests for audio features."""

from __future__ import annotations

import pytest

from earmark.plans import jobs
from earmark.plans.publishing import  publish_dashboard, run_playlists
from earmark.session import fresh_dir
from earmark.sources import pages as P
from earmark.sources import tables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_playlist_job_and_its_rerun(spark, sf001):
    warehouse = fresh_dir(spark, "test-playlists")
    counts = {r["table_name"]: r["row_count"] for r in run_playlists(spark, sf001, warehouse, jobs.RUN_TIME).collect()}
    assert counts == {
        "raw_playlists": jobs.flatten_playlists(spark, sf001).count(),
        "raw_playlist_tracks": jobs.flatten_playlist_tracks(spark, sf001).count(),
        "latest_playlists": jobs.latest_playlists(spark, sf001).count(),
        "latest_playlist_contents": jobs.latest_playlist_contents(spark, sf001).count(),
        "playlist_track_changes": jobs.playlist_track_changes(spark, sf001).count(),
    }
    assert {r["table_name"]: r["row_count"] for r in run_playlists(spark, sf001, warehouse, jobs.RUN_TIME).collect()} == counts
    assert rows(spark.read.parquet(f"{warehouse}/playlists/latest_playlists")) == rows(jobs.latest_playlists(spark, sf001))


def test_every_landed_track_is_requested_once(spark, sf001):
    found = jobs.request_track_features(spark, sf001).collect()
    landed = {r["track_id"] for r in P.play_records(tables.play_pages(spark, sf001)).collect()} - {None, ""}
    answered = {e["id"] for r in tables.feature_pages(spark, sf001).collect() for e in r["audio_features"] if e is not None}
    assert sorted(r["track_id"] for r in found) == sorted(landed)
    assert all(r["answered"] == (r["track_id"] in answered) for r in found)
    sizes = [sum(r["batch_no"] == n for r in found) for n in range(1, max(r["batch_no"] for r in found) + 1)]
    assert all(n == 100 for n in sizes[:-1]) and 0 < sizes[-1] <= 100
