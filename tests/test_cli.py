"""The command line runs jobs and the daily job."""

from __future__ import annotations

from earmark.__main__ import job_names, main
from earmark.session import fresh_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_fct_daily_listening" in listed and "daily_run" in listed and listed == job_names()


def test_runs_a_job(spark, sf0001):
    out = fresh_dir(spark, "test-cli") + "/top_artists"
    assert main(["job", "top_artists", "--root", sf0001, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).columns[:2] == ["listener_id", "rank"]


def test_runs_the_daily_job(spark, sf0001, capsys):
    warehouse = fresh_dir(spark, "test-cli-daily")
    args = ["daily", "--root", sf0001, "--warehouse", warehouse, "--run-time", "2024-04-01T08:00:00Z", "--base-logs", sf0001]
    assert main(args, spark=spark) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 8 and lines[0].startswith("raw_plays\t")
