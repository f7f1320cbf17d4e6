"""Tracks that sound alike: exact nearest neighbours by the four axes of the audio profile.

Tracks are points in four dimensions, and a tree of cuts divides the space into
leaves of a few thousand tracks. Each track first looks for neighbours in its own
leaf. The farthest of them bounds where closer ones can be, so the track then visits
just the leaves within that distance. No track is compared with all others, and no
leaf grows with the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AXES = ("danceability", "energy", "valence", "tempo")
FULL_TEMPO = 200.0
LEAF_TRACKS = 4000
# Most points that the tree of cuts is grown from. Every track is placed in it.
SAMPLE_TRACKS = 100_000
BLOCK = 512

# A cut (axis, where, below, above) or a leaf's number.
Node = tuple | int


def track_points(features: DataFrame) -> DataFrame:
    """track_id and its point: danceability, energy, valence, and tempo as a share of 200, at most 1."""
    known = features.where(F.col("track_id").isNotNull())
    axes = [F.least(F.col(a) / FULL_TEMPO, F.lit(1.0)) if a == "tempo" else F.col(a) for a in AXES]
    for axis in AXES:
        known = known.where(F.col(axis).isNotNull() & ~F.isnan(axis))
    return known.select("track_id", F.array(*axes).alias("point"))


def grow_tree(points: np.ndarray, most: int, first: int = 0) -> tuple[Node, int]:
    """Cut ``points`` at the median of their widest axis until at most ``most`` are together; also the next free leaf number."""
    spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
    axis = int(spread.argmax())
    if len(points) <= most or not spread[axis]:
        return first, first + 1
    where = float(np.median(points[:, axis]))
    below = points[:, axis] < where
    if not below.any():
        where = float(points[points[:, axis] > where, axis].min())
        below = points[:, axis] < where
    left, free = grow_tree(points[below], most, first)
    right, free = grow_tree(points[~below], most, free)
    return (axis, where, left, right), free


def leaves_within(tree: Node, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the numbers of the points that have it within ``reach``; with a reach of 0, the leaf they lie in."""
    open_ = [(tree, np.arange(len(points)))]
    while open_:
        node, rows = open_.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, where, left, right = node
        at, far = points[rows, axis], reach[rows]
        open_ += [(left, rows[at - far < where]), (right, rows[at + far >= where])]


def _visit(tree: Node):
    """Copy each row to the leaves within its reach."""

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.array(batch.column("point").to_pylist(), float).reshape(len(batch), -1)
            for leaf, rows in leaves_within(tree, points, batch.column("reach").to_numpy()):
                some = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array([leaf] * len(rows), pa.int32())], [*batch.schema.names, "leaf"])

    return visit


def _nearest(k: int):
    """The ``k`` nearest tracks of a leaf for each track that visits it."""

    def nearest(visitors: pa.Table, tracks: pa.Table) -> pa.Table:
        names = np.array(tracks.column("there_id").to_pylist(), object)
        there = np.array(tracks.column("there").to_pylist(), float).reshape(-1, len(AXES))
        out: list[tuple[np.ndarray, ...]] = []
        for first in range(0, len(visitors) if len(names) else 0, BLOCK):
            some = visitors.slice(first, BLOCK)
            ids, here = np.array(some.column("track_id").to_pylist(), object), np.array(some.column("point").to_pylist(), float)
            apart = np.sqrt(((here[:, None] - there) ** 2).sum(2))
            # A track may be among those that it is compared with, so one more is taken.
            best = np.argpartition(apart, min(k, len(names) - 1), axis=1)[:, : k + 1]
            left, right = np.repeat(ids, best.shape[1]), names[best.ravel()]
            distance = np.take_along_axis(apart, best, 1).ravel()
            kept = left != right
            out.append((left[kept], right[kept], distance[kept]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("track_id", "similar_track_id", "distance"), columns, (pa.string(), pa.string(), pa.float64()))})

    return nearest


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("track_id").orderBy("distance", "similar_track_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def similar_tracks(features: DataFrame, k: int = 10, leaf_tracks: int = LEAF_TRACKS, sample_tracks: int = SAMPLE_TRACKS) -> DataFrame:
    """The ``k`` tracks nearest to every track, with their distance and rank.

    Tracks that lack one of the four values take no part. Where more than ``k``
    tracks share a point, they are each other's neighbours, and only the first
    k + 1 of them are looked at from elsewhere: a point with a third of the
    catalogue costs no more than any other.
    """
    points = track_points(features).checkpoint()
    same = Window.partitionBy("point").orderBy("track_id")
    first = points.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    crowded = first.groupBy("point").agg(F.collect_list("track_id").alias("_others")).where(F.size("_others") > k)
    together = points.join(crowded, "point").select("track_id", F.explode("_others").alias("similar_track_id"), F.lit(0.0).alias("distance"))
    together = together.where(F.col("track_id") != F.col("similar_track_id"))

    tracks = first.count()
    share = min(1.0, sample_tracks / max(tracks, 1))
    sample = first.where(F.pmod(F.xxhash64("track_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("point")
    sampled = np.array([r["point"] for r in sample.toLocalIterator()], float).reshape(-1, len(AXES))
    tree, _ = grow_tree(sampled, max(1, int(leaf_tracks * share)))

    visit = "track_id string, point array<double>, reach double, leaf int"
    placed = first.withColumn("reach", F.lit(0.0)).mapInArrow(_visit(tree), visit).checkpoint()
    leaves = placed.select(F.col("track_id").alias("there_id"), F.col("point").alias("there"), F.col("leaf").alias("in_leaf")).groupBy("in_leaf")
    found = "track_id string, similar_track_id string, distance double"
    asking = placed.join(crowded, "point", "leftanti")
    at_home = _closest(asking.select("track_id", "point", "leaf").groupBy("leaf").cogroup(leaves).applyInArrow(_nearest(k), found), k).checkpoint()

    # The k-th neighbour so far bounds the search; with fewer than k, everything is in reach.
    reach = at_home.groupBy("track_id").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("reach"))
    going = asking.select("track_id", "point", F.col("leaf").alias("_home")).join(reach, "track_id", "left")
    going = going.select("track_id", "point", F.coalesce("reach", F.lit(float("inf"))).alias("reach"), "_home")
    away = going.mapInArrow(_visit(tree), "track_id string, point array<double>, reach double, _home int, leaf int").where("leaf != _home")
    elsewhere = away.select("track_id", "point", "leaf").groupBy("leaf").cogroup(leaves).applyInArrow(_nearest(k), found)
    every = at_home.drop("rank").unionByName(elsewhere).unionByName(together)
    return _closest(every, k).select("track_id", F.col("rank").cast("int").alias("rank"), "similar_track_id", "distance")
