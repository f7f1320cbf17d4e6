"""Graphs of listening: track-to-track transitions within sessions, their
PageRank, and communities of artists played together.

Iterative algorithms run as a loop of DataFrame joins and aggregations;
the state of each iteration is checkpointed to the shared checkpoint
folder so that lineage (and recomputation after a lost executor) stays
short. Nothing is collected to the driver except convergence scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.requests import global_index

DAMPING = 0.85
# Largest number of a group's members paired within one task.
CHUNK = 512
# Artists of a session, those with the most sessions, to which links are counted first.
HUBS = 3


def track_transitions(sessionized: DataFrame) -> DataFrame:
    """Counts of one track directly followed by another in the same session.

    ``sessionized`` holds ``prev_track_id``, which sessionizing adds on request.
    """
    follows = sessionized.where((F.col("is_new_session") == 0) & F.col("prev_track_id").isNotNull() & F.col("track_id").isNotNull())
    return follows.groupBy(F.col("prev_track_id").alias("from_track_id"), F.col("track_id").alias("to_track_id")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def pagerank(
    edges: DataFrame,
    src: str = "from_track_id",
    dst: str = "to_track_id",
    weight: str = "transitions",
    damping: float = DAMPING,
    rel_tol: float = 1e-7,
    max_iter: int = 500,
) -> DataFrame:
    """Weighted PageRank of the graph ``edges`` (self-loops kept), ranks summing to 1.

    rank(v) = (1 - d) / V + d * (sum over u -> v of rank(u) w(u, v) / out(u)
    + mass of nodes without out-edges / V). Power iteration; the ranks of every
    iteration are checkpointed; the loop stops once no rank moved
    by more than ``rel_tol`` of itself in the last iteration, which leaves
    the result within about ``rel_tol * d / (1 - d)`` of the fixed point.
    """
    spark = edges.sparkSession
    e = edges.groupBy(src, dst).agg(F.sum(weight).cast("double").alias("_w")).checkpoint()
    out = e.groupBy(src).agg(F.sum("_w").alias("_out"))
    nodes = e.select(F.col(src).alias("node")).union(e.select(F.col(dst).alias("node"))).distinct()
    nodes = nodes.join(out.withColumnRenamed(src, "node"), "node", "left")
    # Numbers are shorter than most ids, and every iteration sends one along each edge.
    nodes = global_index(nodes, "_id").checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], f"{src} string, rank double")
    starts = nodes.select(F.col("node").alias(src), F.col("_id").alias("u"), "_out")
    ends = nodes.select(F.col("node").alias(dst), F.col("_id").alias("v"))
    norm = e.join(starts, src).join(ends, dst).select("u", "v", (F.col("_w") / F.col("_out")).alias("p")).checkpoint()
    # The edges stay where their start is, so that an iteration moves only ranks and what flows to each
    # node. The joins are merges: a broadcast would send all ranks through the driver in every iteration.
    norm = norm.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "u").sortWithinPartitions("u")
    norm = norm.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = nodes.select(F.col("_id").alias("node"), F.col("_out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"))
    for _ in range(max_iter):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = norm.join(ranks.select(F.col("node").alias("u"), "rank").hint("merge"), "u").groupBy(F.col("v").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        new = (
            ranks.select("node", "has_out", F.col("rank").alias("_old"))
            .join(contrib.hint("merge"), "node", "left")
            .select(
                "node",
                "has_out",
                "_old",
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))).alias("rank"),
            )
        )
        # The next iteration and the convergence test both read this one. Without its
        # lineage, tasks stay small and report no metrics of earlier iterations to the driver.
        new = new.checkpoint()
        moved = new.where(F.abs(F.col("rank") - F.col("_old")) > F.lit(rel_tol) * F.col("rank")).limit(1).count()
        ranks = new.drop("_old")
        if moved == 0:
            named = nodes.select(F.col("node").alias(src), F.col("_id").alias("node")).join(ranks.hint("merge"), "node").select(src, "rank").checkpoint()
            norm.unpersist()
            return named
    raise RuntimeError(f"ranks still move by more than {rel_tol} of themselves after {max_iter} iterations")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id in its connected component.

    Edges (a, b) are rewired in alternating rounds: first each node's larger
    neighbours are hung on its smallest one, then its smaller neighbours. The
    graph shrinks to one star per component after a number of rounds that
    grows with the logarithm of its size, however long its chains are. The
    loop ends when a round changes nothing; each round is checkpointed.
    """
    links = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
        links = both.join(lowest, "a").where((F.col("b") > F.col("a"))).select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("_m"))
        links = links.join(lowest, "a").select(F.when(F.col("b") == F.col("_m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("_m").alias("b"))
        links = links.distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("a").alias(node), F.col("b").alias("_root"))
    return nodes.select(node).join(roots, node, "left").select(node, F.coalesce("_root", node).alias("label"))


def _pairs_apart(members: DataFrame, group: Sequence[str], item: str, chunk: int, apart: str) -> DataFrame:
    """Pairs (a, b) sharing a group, once for each, whose values of ``apart`` differ.

    Items with the commonest value are never paired with each other, so only the
    others are repeated for every chunk of a group's items.
    """
    commonest = members.groupBy(apart).agg(F.count_distinct(item).alias("_n")).orderBy(F.desc("_n"), apart).limit(1).select(apart, F.lit(True).alias("_common"))
    sizes = members.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk)).alias("_nc"))
    tagged = members.join(F.broadcast(commonest), apart, "left").join(sizes, list(group))
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("_nc") - F.lit(1)))
    left = tagged.where(F.col("_common").isNull()).select(*group, every_chunk.alias("_c"), F.col(item).alias("_a"), F.col(apart).alias("_la"))
    right = tagged.select(*group, F.pmod(F.xxhash64(item), F.col("_nc")).alias("_c"), F.col(item).alias("_b"), F.col(apart).alias("_lb"), "_common")
    once = F.col("_common").isNotNull() | (F.col("_a") < F.col("_b"))
    return left.join(right, [*group, "_c"]).where((F.col("_la") != F.col("_lb")) & once).select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))


def co_occurring_pairs(members: DataFrame, group: Sequence[str], item: str, chunk: int = CHUNK, apart: str | None = None) -> DataFrame:
    """Every unordered pair of distinct ``item``s sharing a group, with the number of groups they share.

    Counting shared groups needs each pair of a group once. A group with k
    items yields k(k-1)/2 pairs, so large groups are split: items are hashed
    into ceil(k / chunk) chunks and pairs are formed per pair of chunks,
    joined on (group, chunk, chunk). No task then holds more than chunk^2
    pairs, and pair counts are partially aggregated before the shuffle.

    With ``apart``, only pairs whose values of that column differ are counted.
    """
    if apart is not None:
        return _pairs_apart(members, group, item, chunk, apart).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_k"))
    tagged = members.join(sizes, list(group)).withColumn("_nc", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk))))
    tagged = tagged.withColumn("_c", F.pmod(F.xxhash64(item), F.col("_nc")))
    every_chunk = F.sequence(F.lit(0), F.col("_nc") - F.lit(1))
    left = tagged.select(*group, F.col("_c").alias("_c1"), F.explode(every_chunk).alias("_c2"), F.col(item).alias("_a"))
    right = tagged.select(*group, F.explode(every_chunk).alias("_c1"), F.col("_c").alias("_c2"), F.col(item).alias("_b"))
    left = left.where(F.col("_c1") <= F.col("_c2"))
    right = right.where(F.col("_c1") <= F.col("_c2"))
    joined = left.join(right, [*group, "_c1", "_c2"]).where((F.col("_c1") < F.col("_c2")) | (F.col("_a") < F.col("_b")))
    pairs = joined.where(F.col("_a") != F.col("_b")).select(
        F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")
    )
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def artist_communities(sessionized: DataFrame, min_sessions: int = 3, keys: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Connected communities of artists linked by co-occurring in at least ``min_sessions`` sessions.

    A long session has too many pairs of artists to count them all. Most artists
    are linked to one of those with the most sessions, so these links are counted
    first. Then only pairs of artists that are not yet connected matter, and all
    of those are counted.
    """
    session = [*keys, "session_id"]
    artists = sessionized.where(F.col("artist_id").isNotNull()).select(*session, "artist_id").distinct().checkpoint()
    nodes = artists.groupBy(F.col("artist_id").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
    often = nodes.where(F.col("_n") >= min_sessions).checkpoint()  # no other artist can have a link
    members = artists.join(often.withColumnRenamed("node", "artist_id"), "artist_id").checkpoint()
    place = F.row_number().over(Window.partitionBy(*session).orderBy(F.desc("_n"), "artist_id"))
    hubs = members.withColumn("_place", place).where(F.col("_place") <= HUBS).select(*session, F.col("artist_id").alias("b"))
    with_hubs = members.join(hubs, session).where(F.col("artist_id") != F.col("b")).groupBy(F.col("artist_id").alias("a"), "b")
    links = with_hubs.agg(F.count(F.lit(1)).alias("_shared")).where(F.col("_shared") >= min_sessions).select("a", "b").checkpoint()
    grouped = members.select(*session, "artist_id").join(connected_components(often, links).withColumnRenamed("node", "artist_id"), "artist_id")
    pairs = co_occurring_pairs(grouped.checkpoint(), session, "artist_id", apart="label")
    labels = connected_components(nodes, links.union(pairs.where(F.col("shared") >= min_sessions).select("a", "b")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("artist_id"), F.col("label").alias("component_id"), "component_size")


def mood_transitions(sessionized: DataFrame, keys: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Per listener, how often one play's mood is followed by another's in the same session.

    ``sessionized`` holds ``prev_mood``, which sessionizing adds on request;
    share is the fraction of the listener's transitions leaving ``from_mood``
    that go to ``to_mood``.
    """
    follows = sessionized.where(F.col("is_new_session") == 0)
    counts = follows.groupBy(*keys, F.col("prev_mood").alias("from_mood"), F.col("mood").alias("to_mood")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    leaving = F.sum("transitions").over(Window.partitionBy(*keys, "from_mood"))
    return counts.select(*keys, "from_mood", "to_mood", "transitions", (F.col("transitions") / leaving).alias("share"))
