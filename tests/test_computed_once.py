"""Costly inputs are computed once, however many steps read them."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F
from earmark.functions.timecols import utc_instant
from earmark.operators import staging as G
from earmark.operators.quarantine import stage_readable
from tests.counting import counted


def test_latest_load_at_any_time_equals_staging_what_was_loaded_by_then(spark):
    times = ["2024-01-01", "2024-01-02", "2024-01-03", None]
    rows = [(k, t, b, r) for k, (t, b, r) in itertools.product(("x", None), itertools.product(times, ("b1", "b2"), ("r1", "r2")))]
    loads = spark.createDataFrame(rows, "track_id string, loaded_at string, batch_id string, raw_data string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    loads = loads.withColumn("value", F.concat_ws(" ", "loaded_at", "batch_id", "raw_data"))
    marked = G.with_superseded(loads, ("track_id",))
    for day in ("2023-12-31", "2024-01-01", "2024-01-02", "2024-01-09"):
        cutoff = utc_instant(f"{day}T00:00:00Z")
        expected = G.latest_per_key(loads.where(F.col("loaded_at") <= cutoff), ("track_id",), G.latest_load()).select("track_id", "value")
        assert sorted(G.latest_as_of(marked, cutoff).select("track_id", "value").collect(), key=str) == sorted(expected.collect(), key=str)


def test_quarantine_checks_records_once(spark, tmp_path):
    # Made-up records, one of them deliberately cut short.
    plays = [(1, '{"played_at": "2024-01-01T10:00:00Z", "track_id": "t%d"}' % i, "b") for i in range(9)] + [(1, '{"played_at": "2024-', "b")]
    play_log, computed = counted(spark.createDataFrame(plays, "listener_id long, raw_data string, batch_id string").withColumn("loaded_at", utc_instant("2024-01-02T00:00:00Z")))
    feature_log = play_log.drop("listener_id").where("false")
    found = stage_readable(play_log, feature_log, str(tmp_path)).collect()
    assert [(r["accepted"], r["quarantined"]) for r in found] == [(9, 1)]
    assert computed.value <= 20  # once for each log
