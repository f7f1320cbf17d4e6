"""Nearest tracks equal a brute-force search, also with crowded points and far-off ones."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from earmark.operators.neighbours import similar_tracks
from earmark.operators.staging import stage_audio_features
from earmark.sources import tables

SCHEMA = "track_id string, danceability double, energy double, valence double, tempo double, loudness double"


def brute_force(rows, k):
    known = [r for r in rows if None not in r[:5]]
    points = np.array([(d, e, v, min(t / 200, 1.0)) for _, d, e, v, t, *_ in known])
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    np.fill_diagonal(apart, np.inf)
    return {r[0]: np.sort(row)[: min(k, len(known) - 1)] for r, row in zip(known, apart)}


def check(found, rows, k):
    expected = brute_force(rows, k)
    points = {r[0]: np.array([*r[1:4], min(r[4] / 200, 1.0)]) for r in rows if None not in r[:5]}
    by_track = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_track[r["track_id"]].append(r)
        assert r["distance"] == pytest.approx(np.sqrt(((points[r["track_id"]] - points[r["similar_track_id"]]) ** 2).sum()), abs=1e-12)
    assert set(by_track) == {t for t, d in expected.items() if len(d)}
    for track, near in by_track.items():
        assert [r["rank"] for r in near] == list(range(1, len(near) + 1))
        assert len({r["similar_track_id"] for r in near} - {track}) == len(near)
        np.testing.assert_allclose([r["distance"] for r in near], expected[track], atol=1e-12)


@pytest.mark.parametrize("leaf_tracks", [20, 4000])
def test_equals_brute_force(spark, leaf_tracks):
    rng = np.random.default_rng(4)
    rows = [(f"t{i}", *np.round(rng.normal(0.5, 0.2, 3), 3).tolist(), float(rng.integers(60, 220)), -5.0) for i in range(400)]
    rows += [(f"same{i}", 0.5, 0.5, 0.5, 120.0, -5.0) for i in range(60)]
    rows += [("far", 9.0, -3.0, 0.5, 0.0, -5.0), ("no tempo", 0.1, 0.1, 0.1, None, -5.0), (None, 0.1, 0.1, 0.1, 90.0, -5.0)]
    found = similar_tracks(spark.createDataFrame(rows, SCHEMA), 10, leaf_tracks).collect()
    check(found, rows, 10)


def test_few_and_no_tracks(spark):
    rows = [(f"t{i}", 0.1 * i, 0.2, 0.3, 100.0, 0.0) for i in range(4)]
    check(similar_tracks(spark.createDataFrame(rows, SCHEMA)).collect(), rows, 10)
    assert similar_tracks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_landed_features(spark, sf001):
    features = stage_audio_features(tables.feature_log(spark, sf001))
    rows = [tuple(r) for r in features.select("track_id", "danceability", "energy", "valence", "tempo").collect()]
    check(similar_tracks(features).collect(), rows, 10)
