"""Properties that must hold on any input: replay, partitioning, reconciliation."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from earmark.plans import jobs


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_daily_and_session_plays_reconcile_with_staging(spark, sf001):
    staged = jobs.stage_plays(spark, sf001).count()
    daily = jobs.build_fct_daily_listening(spark, sf001).agg(F.sum("tracks_played")).first()[0]
    sessions = jobs.build_fct_listening_sessions(spark, sf001).agg(F.sum("tracks_played")).first()[0]
    all_plays = jobs.sessions_all_plays(spark, sf001).agg(F.sum("tracks_played")).first()[0]
    assert staged == daily == sessions == all_plays


def test_mood_shares_sum_to_one(spark, sf001):
    shares = jobs.mood_share(spark, sf001).groupBy("listener_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares)


def test_history_has_at_most_one_open_version_per_key(spark, sf001):
    history = jobs.snapshot_listening_habits(spark, sf001)
    open_per_key = history.where(F.col("valid_to").isNull()).groupBy("listener_id", "artist_id").count()
    assert open_per_key.where("count > 1").count() == 0
    assert history.select("version_id").distinct().count() == history.count()
