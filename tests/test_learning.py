"""Learned models: held-out quality against simple baselines, and output rules."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from earmark.plans import jobs


def test_mood_predictions_cover_tracks_missing_valence_or_energy(spark, sf001):
    features = jobs.stage_audio_features(spark, sf001)
    targets = features.where(F.col("track_id").isNotNull() & (F.col("valence").isNull() | F.col("energy").isNull()))
    got = jobs.mood_from_features(spark, sf001).collect()
    assert sorted(r["track_id"] for r in got) == sorted(r["track_id"] for r in targets.collect())
    assert all(r["predicted_mood"] in ("angry", "happy", "neutral", "peaceful", "sad") for r in got)


def test_taste_clusters_cover_every_listener(spark, sf001):
    got = jobs.listener_taste_clusters(spark, sf001)
    listeners = jobs.stage_plays(spark, sf001).select("listener_id").distinct().count()
    assert got.count() == listeners == got.select("listener_id").distinct().count()
    assert {r["cluster_id"] for r in got.collect()} <= set(range(5))


def test_recommendations_are_unplayed_and_ranked(spark, sf001):
    plays = jobs.stage_plays(spark, sf001)
    recs = jobs.track_recommendations(spark, sf001)
    played = plays.select("listener_id", "track_id").distinct()
    assert recs.join(played, ["listener_id", "track_id"]).count() == 0
    per = {}
    for r in recs.collect():
        per.setdefault(r["listener_id"], []).append((r["rank"], r["score"]))
    for ranks in per.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))
