"""Graph and sketch queries against brute-force answers on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from earmark.plans import jobs
from earmark.plans.reference_sql import reference_sql, with_staging
from tests.compare import duckdb_rows

SESSION_ARTISTS = """
, session_artists AS (
  SELECT DISTINCT listener_id, session_id, artist_id FROM sessionized WHERE artist_id IS NOT NULL
)
"""

# Artist pairs sharing at least three sessions, the links of the community graph.
LINKS = with_staging(
    SESSION_ARTISTS
    + """
SELECT a.artist_id AS a, b.artist_id AS b
FROM session_artists a
JOIN session_artists b
  ON a.listener_id = b.listener_id AND a.session_id = b.session_id AND a.artist_id < b.artist_id
GROUP BY a.artist_id, b.artist_id
HAVING count(*) >= 3
"""
)
NODES = with_staging(SESSION_ARTISTS + "SELECT DISTINCT artist_id FROM session_artists")


@pytest.fixture(scope="module")
def staged_rows(spark, sf001):
    return jobs.stage_plays(spark, sf001).select("listener_id", "played_at", "track_id").collect()


def test_pagerank_matches_power_iteration(spark, sf001):
    _, edges = duckdb_rows(sf001, reference_sql("track_transitions"))
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {n: i for i, n in enumerate(nodes)}
    v = len(nodes)
    m = np.zeros((v, v))
    for a, b, w in edges:
        m[index[a], index[b]] += w
    out = m.sum(axis=1)
    rank = np.full(v, 1.0 / v)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ m[out > 0]
        new = 0.15 / v + 0.85 * (flow + dangling / v)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r["track_id"]: r["rank"] for r in jobs.track_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n, i in index.items():
        assert got[n] == pytest.approx(rank[i], rel=1e-6)


def test_communities_match_union_find(spark, sf001):
    _, links = duckdb_rows(sf001, LINKS)
    _, nodes = duckdb_rows(sf001, NODES)
    parent = {n[0]: n[0] for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for n in g}
    got = {r["artist_id"]: (r["component_id"], r["component_size"]) for r in jobs.artist_communities(spark, sf001).collect()}
    assert got == expected


def test_approx_daily_listeners_within_bounds(spark, sf001, staged_rows):
    exact = {}
    for r in staged_rows:
        if r["played_at"] is not None:
            exact.setdefault(r["played_at"].date(), set()).add(r["listener_id"])
    got = {r["play_date"]: r["listeners_est"] for r in jobs.approx_daily_unique_listeners(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        n = len(s)
        assert got[d] == n if n <= 100 else abs(got[d] - n) <= 0.05 * n


def test_approx_track_listeners_within_bounds(spark, sf001, staged_rows):
    exact, plays = {}, {}
    for r in staged_rows:
        if r["track_id"] is not None:
            exact.setdefault(r["track_id"], set()).add(r["listener_id"])
            plays[r["track_id"]] = plays.get(r["track_id"], 0) + 1
    for r in jobs.approx_track_listeners(spark, sf001).collect():
        n = len(exact[r["track_id"]])
        assert r["plays"] == plays[r["track_id"]] and r["listeners_est"] <= r["plays"]
        assert r["listeners_est"] == n if n <= 100 else abs(r["listeners_est"] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf001, staged_rows):
    total = len(staged_rows)
    counts = {}
    for r in staged_rows:
        if r["track_id"] is not None:
            counts[r["track_id"]] = counts.get(r["track_id"], 0) + 1
    got = {r["track_id"]: r["est_plays"] for r in jobs.heavy_hitter_tracks(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.005 * total} <= set(got)
    assert all(counts[t] >= 0.004 * total and abs(got[t] - counts[t]) <= 0.001 * total for t in got)


def test_quantiles_within_rank_bounds(spark, sf001):
    sessions = jobs.build_fct_listening_sessions(spark, sf001).select("listener_id", "total_minutes").collect()
    per = {}
    for r in sessions:
        if r["total_minutes"] is not None:
            per.setdefault(r["listener_id"], []).append(r["total_minutes"])
    for r in jobs.approx_minutes_quantiles(spark, sf001).collect():
        values = sorted(per[r["listener_id"]])
        n = len(values)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_size_and_rows(spark, sf001, staged_rows):
    n = len(staged_rows)
    sample = jobs.sampled_plays(spark, sf001).collect()
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    keys = [(r["listener_id"], r["played_at_text"], r["track_id"]) for r in sample]
    assert len(keys) == len(set(keys))


def test_co_occurring_pairs_split_large_groups_exactly(spark):
    from earmark.operators.graph import co_occurring_pairs

    # Made-up memberships: one group of 40 items, one of 5, overlapping.
    rows = [("g1", f"i{i:02d}") for i in range(40)] + [("g2", f"i{i:02d}") for i in range(35, 40)]
    members = spark.createDataFrame(rows, "g string, item string")
    got = {(r["a"], r["b"]): r["shared"] for r in co_occurring_pairs(members, ["g"], "item", chunk=7).collect()}
    expected = {}
    for g in ("g1", "g2"):
        items = sorted(i for gg, i in rows if gg == g)
        for x in range(len(items)):
            for y in range(x + 1, len(items)):
                expected[(items[x], items[y])] = expected.get((items[x], items[y]), 0) + 1
    assert got == expected


def test_sample_keeps_the_hot_listener_share(spark):
    from earmark.operators.sketches import sampled_plays

    # Made-up plays: listener 1 holds a third of 30,000 rows.
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 1L, id) AS listener_id",
        "CAST(id AS STRING) AS played_at_text",
        "TIMESTAMP '2024-01-01 00:00:00' AS played_at",
        "CONCAT('t', id % 50) AS track_id",
        "'a' AS artist_id",
        "1000L AS duration_ms",
    )
    sample = sampled_plays(df).collect()
    n, k = 30_000, len(sample)
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    share = sum(1 for r in sample if r["listener_id"] == 1) / k
    assert abs(share - 1 / 3) <= 4 * math.sqrt((1 / 3) * (2 / 3) / k)
    again = sampled_plays(df.repartition(7)).collect()
    assert sorted(r["played_at_text"] for r in again) == sorted(r["played_at_text"] for r in sample)
