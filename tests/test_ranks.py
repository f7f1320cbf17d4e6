"""Ranks of a graph's nodes stay on the executors."""

from __future__ import annotations

import pytest

from earmark.operators import graph as GR
from earmark.session import shared_dir


def test_no_iteration_sends_the_ranks_through_the_driver(spark, monkeypatch):
    shared_dir(spark)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("b", "c", 3)], "from_track_id string, to_track_id string, transitions long")
    plans, checkpoint = [], type(edges).checkpoint

    def noted(df, *args, **kwargs):
        result = checkpoint(df, *args, **kwargs)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(type(edges), "checkpoint", noted)
    ranks = {r["from_track_id"]: r["rank"] for r in GR.pagerank(edges).collect()}
    iterations = [plan for plan in plans if "_old" in plan]
    assert iterations and not any("Broadcast" in plan for plan in iterations)
    # a has a quarter of b's weight, c three quarters; c has no way out.
    a, b, c = ranks["a"], ranks["b"], ranks["c"]
    rest = 0.05 + 0.85 * c / 3
    assert (a, b, c) == pytest.approx((rest + 0.85 * b / 4, rest + 0.85 * a, rest + 0.85 * b * 3 / 4), rel=1e-6)
    assert a + b + c == pytest.approx(1)
