"""Approximate answers with bounded error and bounded memory per task.

Distinct counts use HyperLogLog sketches (DataSketches HLL): sketches are
built per partition, merged in the shuffle, and small sets are counted
exactly by the sketch's list mode. Quantiles use Spark's percentile
approximation with an accuracy well inside the stated rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative
# standard error, so a 5% bound is over six standard errors.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_daily_unique_listeners(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per UTC day, with the exact play count."""
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(F.to_date("played_at").alias("play_date"))
        .agg(approx_distinct("listener_id").alias("listeners_est"), F.count(F.lit(1)).alias("plays"))
    )


def approx_track_listeners(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per track (never above its plays), with exact plays."""
    agg = plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        approx_distinct("listener_id").alias("_est"), F.count(F.lit(1)).alias("plays")
    )
    return agg.select("track_id", F.least(F.col("_est"), F.col("plays")).alias("listeners_est"), "plays")


def approx_minutes_quantiles(sessions: DataFrame, keys: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes per listener."""
    q = F.percentile_approx("total_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = sessions.where(F.col("total_minutes").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    return agg.select(*keys, "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_tracks(plays: DataFrame, support: float = 0.005) -> DataFrame:
    """Tracks with at least ``support`` of all plays (NULL track ids count in the total).

    Counting is a grouped count with map-side partial aggregation, so each
    task holds at most one counter per distinct track it sees and the counts
    are exact; only tracks above the threshold are returned.
    """
    counts = plays.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("est_plays"))
    total = plays.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_plays") >= F.lit(support) * total).select("track_id", "est_plays")


SAMPLE_SCALE = 1 << 30


def sampled_plays(plays: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A uniform Bernoulli sample: each row kept independently with probability ``fraction``.

    The draw is a hash of the play's key and the seed, not a random stream
    over a partition, so a retried task keeps exactly the same rows whatever
    order its input arrives in.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "listener_id", "played_at_text", "track_id"), F.lit(SAMPLE_SCALE))
    kept = plays.where(draw < F.lit(int(fraction * SAMPLE_SCALE)))
    return kept.select("listener_id", "played_at_text", "played_at", "track_id", "artist_id", "duration_ms")
