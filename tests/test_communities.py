"""Communities of artists: links outside the best connected artists, and long sessions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from earmark.operators.graph import artist_communities
from earmark.session import shared_dir


def _communities(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_every_link_counts(spark):
    shared_dir(spark)
    rng = random.Random(5)
    sessions = [{f"a{g}{rng.randrange(12):02}" for g in rng.sample(range(6), rng.choice((1, 1, 1, 2))) for _ in range(4)} for _ in range(150)]
    rows = [(i % 7, i, a) for i, s in enumerate(sessions) for a in s]
    shared = Counter(pair for s in sessions for pair in combinations(sorted(s), 2))
    for least in (3, 5, 7):
        expected = _communities([p for p, n in shared.items() if n >= least], {a for s in sessions for a in s})
        got = artist_communities(spark.createDataFrame(rows, "listener_id long, session_id long, artist_id string"), least).collect()
        assert {r["artist_id"]: r["component_id"] for r in got} == expected
        assert {r["artist_id"]: r["component_size"] for r in got} == {a: Counter(expected.values())[c] for a, c in expected.items()}


def test_long_sessions_are_not_paired_in_full(spark):
    shared_dir(spark)
    plays = spark.range(3 * 40_000).select(F.lit(1).alias("listener_id"), (F.col("id") % 3).alias("session_id"), F.format_string("%06d", F.floor(F.col("id") / 3)).alias("artist_id"))
    assert artist_communities(plays).groupBy("component_id", "component_size").count().collect() == [("000000", 40_000, 40_000)]
