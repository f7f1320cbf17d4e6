"""The golden fixture: eight hand-made plays of four tracks by one listener."""

from __future__ import annotations

import datetime as dt

import pytest

from earmark.operators import enrich as E
from earmark.operators import staging as G
from tests.fixtures import golden_logs


@pytest.fixture(scope="module")
def enriched(spark):
    plays, features = golden_logs(spark)
    return E.enrich_plays(G.stage_plays(plays), G.stage_audio_features(features)).cache()


def test_repeated_load_keeps_latest_popularity(spark, enriched):
    row = enriched.where("played_at_text = '2024-01-01T10:08:00Z'").collect()
    assert len(row) == 1 and row[0]["popularity"] == 20


def test_stale_feature_load_loses(enriched):
    row = enriched.where("track_id = 't2'").select("valence", "energy", "mood").first()
    assert (row["valence"], row["energy"], row["mood"]) == (0.2, 0.3, "sad")
