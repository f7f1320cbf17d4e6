"""Physical plans: built-in expressions only, no single-task windows over plays."""

from __future__ import annotations

import pytest

from earmark.plans import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

PER_LISTENER_JOBS = [
    "stage_plays",
    "enrich_plays",
    "sessionize_plays",
    "mood_share",
    "audio_profile",
    "mood_by_time",
    "top_artists_in_period",
    "recent_plays",
    "listening_streaks",
    "artist_discovery",
    "load_overlap",
    "track_transitions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PER_LISTENER_JOBS)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert "SinglePartition" not in plan, plan


def test_raw_log_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.late_arrivals(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan and all("batch_id" not in line.split("ReadSchema")[-1] for line in scan)


def test_latest_load_dedup_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.stage_plays(spark, sf0001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["top_artists_in_period", "top_tracks_in_period", "recent_plays"])
def test_period_is_filtered_before_the_dedup(spark, sf0001, name):
    below = _plan(getattr(jobs, name)(spark, sf0001)).split("WindowGroupLimit")[-1]
    assert "Filter" in below and "2024-03-" in below
