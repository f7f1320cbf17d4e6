"""Suggested tracks, compared block by block, against a plain count over all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

from earmark.operators import playlists as PL
from earmark.session import shared_dir


def test_suggestions_of_many_small_blocks_equal_a_plain_count(spark, monkeypatch):
    shared_dir(spark)
    for name, size in (("PLAYLISTS_AT_ONCE", 3), ("TRACKS_AT_ONCE", 7), ("CELLS", 20)):
        monkeypatch.setattr(PL, name, size)
    dice = random.Random(5)
    plays = [(who, dice.randrange(9), f"t{dice.randrange(40)}") for who in (1, 1, 1, 2) for _ in range(60)]
    owned = {(who, f"p{who}-{i}"): {f"t{dice.randrange(45)}" for _ in range(4)} for who in (1, 2, 3) for i in range(8)}
    expected = []
    for (who, playlist), own in owned.items():
        sessions = {}
        for _, session, track in (p for p in plays if p[0] == who):
            sessions.setdefault(track, set()).add(session)
        of_playlist = set().union(*(sessions.get(t, set()) for t in own))
        scores = [(-Fraction(len(s & of_playlist), len(s | of_playlist)), t, len(s & of_playlist)) for t, s in sessions.items() if t not in own and s & of_playlist]
        expected += [(who, playlist, rank, t, shared, float(-score)) for rank, (score, t, shared) in enumerate(sorted(scores)[:10], 1)]
    found = PL.playlist_suggestions(
        spark.createDataFrame(list(owned), "listener_id long, playlist_id string"),
        spark.createDataFrame([(p, t) for (_, p), own in owned.items() for t in own], "playlist_id string, track_id string"),
        spark.createDataFrame([*plays, (1, 1, None)], "listener_id long, session_id long, track_id string"),
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)
