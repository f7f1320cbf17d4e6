"""Streaming operators on small made-up files, compared with the batch rules.

All plays and loads written here are invented for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from earmark import schemas
from earmark.operators.enrich import ENRICHED_FEATURES
from earmark.session import fresh_dir
from earmark.streaming import dedup as SD
from earmark.streaming import windows as SW
from tests.fixtures import at, play_record

ENRICHED = T.StructType(
    [
        T.StructField("listener_id", T.LongType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
    ]
)


def _plays(spark, rows):
    return spark.createDataFrame([(1, at(t), "t", "a", 60000, 0.5, 0.5) for t in rows], ENRICHED)


def test_session_windows_follow_the_minute_boundary_rule(spark):
    run = fresh_dir(spark, "test-stream-sessions")
    times = ["2024-01-01T10:00:59Z", "2024-01-01T10:31:00Z", "2024-01-01T11:00:00Z", "2024-01-01T11:30:59Z"]
    _plays(spark, times).coalesce(1).write.parquet(f"{run}/in")
    # A play much later advances the watermark so the sessions above close.
    _plays(spark, ["2024-03-15T00:00:00Z"]).coalesce(1).write.mode("append").parquet(f"{run}/in")
    out = SW.stream_sessions(spark, f"{run}/in", ENRICHED, f"{run}/out", f"{run}/ckpt", delay_days=30)
    got = sorted((r["session_start"], r["tracks_played"]) for r in out.collect())
    assert got == [(dt.datetime(2024, 1, 1, 10, 0, 59), 1), (dt.datetime(2024, 1, 1, 10, 31), 3)]


def test_daily_windows_count_distinct_tracks(spark):
    run = fresh_dir(spark, "test-stream-daily")
    rows = [(1, at("2024-01-01T10:00:00Z"), "t1", "a", 60000, 0.5, 0.5), (1, at("2024-01-01T11:00:00Z"), "t1", "a", 60000, 0.7, None)]
    spark.createDataFrame(rows, ENRICHED).coalesce(1).write.parquet(f"{run}/in")
    _plays(spark, ["2024-03-15T00:00:00Z"]).coalesce(1).write.mode("append").parquet(f"{run}/in")
    out = SW.stream_daily(spark, f"{run}/in", ENRICHED, f"{run}/out", f"{run}/ckpt").collect()
    assert [(r["play_date"], r["tracks_played"], r["unique_tracks"], r["total_minutes"], r["avg_valence"]) for r in out] == [
        (dt.date(2024, 1, 1), 2, 1, 2.0, 0.5)
    ]


def test_dedup_keeps_first_arrival_across_restarts(spark):
    run = fresh_dir(spark, "test-stream-dedup")
    key_time = "2024-01-01T10:00:00Z"

    def log(rows):
        return spark.createDataFrame(rows, schemas.RAW_PLAYS).coalesce(1)

    # Two loads in the first file tie on load time; the smaller batch id wins.
    log(
        [
            (1, play_record(key_time, "t1", popularity=3), at("2024-01-02T07:00:00Z"), "B"),
            (1, play_record(key_time, "t1", popularity=2), at("2024-01-02T07:00:00Z"), "A"),
        ]
    ).write.parquet(f"{run}/in")
    assert SD.stream_dedup_plays(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt").count() == 0
    # A later reload never replaces it; a play two months on closes it.
    later = [(1, play_record(key_time, "t1", popularity=9), at("2024-01-03T07:00:00Z"), "C"), (1, play_record("2024-03-01T10:00:00Z", "t2"), at("2024-03-02T07:00:00Z"), "D")]
    log(later).write.mode("append").parquet(f"{run}/in")
    closed = SD.stream_dedup_plays(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    assert [(r["track_id"], r["popularity"], r["loaded_at"]) for r in closed.collect()] == [("t1", 2, dt.datetime(2024, 1, 2, 7))]
    # A restart without new files repeats nothing.
    assert SD.stream_dedup_plays(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt").count() == 1


def test_sessions_and_days_read_the_enriched_stream(spark):
    run = fresh_dir(spark, "test-connected-streams")
    features = spark.createDataFrame([("t1", *[0.5] * 9)], "track_id string, " + ", ".join(f"{c} double" for c in ENRICHED_FEATURES))
    times = ["2024-01-01T10:00:00Z", "2024-01-01T10:05:00Z", "2024-01-01T12:00:00Z", "2024-01-02T09:00:00Z", "2024-03-15T09:00:00Z", "2024-06-15T09:00:00Z"]

    def land(some):
        rows = [(1, play_record(t, "t1", **({} if i % 2 else {"track_id": None})), at(t), "A") for i, t in enumerate(some)]
        spark.createDataFrame(rows * 2, schemas.RAW_PLAYS).write.mode("append").parquet(f"{run}/log")

    def run_all():
        enriched = SD.stream_enrich_plays(spark, f"{run}/log", features, f"{run}/plays", f"{run}/ckpt/plays")
        assert [f.simpleString() for f in enriched.schema] == [f.simpleString() for f in SD.enriched_schema()]
        sessions = SW.stream_sessions(spark, f"{run}/plays", SD.enriched_schema(), f"{run}/sessions", f"{run}/ckpt/sessions", delay_days=1)
        daily = SW.stream_daily(spark, f"{run}/plays", SD.enriched_schema(), f"{run}/daily", f"{run}/ckpt/daily", delay_days=1)
        return enriched, sessions, daily

    land(times[:3])
    run_all()
    land(times[3:])
    for _ in range(2):  # the second run finds nothing new
        enriched, sessions, daily = run_all()
        assert sorted((r["played_at"], r["energy"]) for r in enriched.collect())[:2] == [(dt.datetime(2024, 1, 1, 10), None), (dt.datetime(2024, 1, 1, 10, 5), 0.5)]
        assert enriched.count() == 5
        assert sorted((r["session_start"], r["tracks_played"]) for r in sessions.collect()) == [
            (dt.datetime(2024, 1, 1, 10), 2), (dt.datetime(2024, 1, 1, 12), 1), (dt.datetime(2024, 1, 2, 9), 1)
        ]
        assert sorted((r["play_date"], r["tracks_played"]) for r in daily.collect()) == [(dt.date(2024, 1, 1), 3), (dt.date(2024, 1, 2), 1)]
