"""Incremental refresh of the daily mart: only the listener days that new loads touch.

A day changes when a play of it is loaded, late or again, or when the audio features
of a track played on it change, however long ago that was. Those days are built anew
from the logs, and all others are taken over. The mart is kept in versions, so that
readers of the last one are not disturbed; each row notes up to which load time the
logs were read, which is where the next refresh goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earmark.operators import enrich as E
from earmark.operators import marts as M
from earmark.operators import staging as G
from earmark.operators.history import read_latest_history, write_history_version

DAY = ("listener_id", "play_date")
RELATIVE = 1e-9


def _same(kind: str, a: Column, b: Column) -> Column:
    """Equal, NULLs included; averages may differ by the order in which they were summed."""
    close = F.abs(a - b) <= F.lit(RELATIVE) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False)) if kind == "double" else a.eqNullSafe(b)


def changed_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tracks whose staged audio features are new or differ in a value that plays are given."""
    old = before.select(F.col("track_id").alias("_old"), *[F.col(c).alias(f"_{c}") for c in E.ENRICHED_FEATURES])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in E.ENRICHED_FEATURES]
    joined = after.where(F.col("track_id").isNotNull()).join(old, F.col("track_id") == F.col("_old"), "left")
    return joined.where(F.col("_old").isNull() | ~F.array_min(F.array(*same))).select("track_id")


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks ('added') or has with other values ('changed')."""
    values = [(c, t) for c, t in new.dtypes if c not in DAY]
    before = old.select(*[F.col(c).alias(f"_{c}") for c in new.columns], F.lit(True).alias("_found"))
    joined = new.join(before, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DAY], "left")
    same = F.array_min(F.array(*[_same(t, F.col(c), F.col(f"_{c}")) for c, t in values]))
    change = F.when(F.col("_found").isNull(), "added").when(~same, "changed")
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(*DAY, "change", *[c for c, _ in values])


def refresh_daily_mart(play_log: DataFrame, feature_log: DataFrame, root: str) -> DataFrame:
    """Bring the mart under ``root`` up to date with the logs; return the days that were added or changed.

    The first refresh builds the whole mart. One without new loads writes nothing
    and returns no rows. Loads are new if their load time is later than any that
    the last refresh read.
    """
    spark = play_log.sparkSession
    mart = read_latest_history(spark, root)
    plays, features = G.parse_plays_with_raw(play_log), G.parse_audio_features(feature_log, keep=("loaded_at", "batch_id", "raw_data"))
    until = max(filter(None, (log.agg(F.max("loaded_at")).first()[0] for log in (play_log, feature_log))), default=None)
    staged = G.stage_parsed_features(features)
    if mart is None:
        full = M.fct_daily_listening(E.enrich_plays(G.stage_parsed_plays(plays), staged))
        written = write_history_version(full.withColumn("loaded_until", F.lit(until).cast("timestamp")), root).drop("loaded_until")
        return written.select(*DAY, F.lit("added").alias("change"), *[c for c in written.columns if c not in DAY])

    since = F.lit(mart.agg(F.max("loaded_until")).first()[0]).cast("timestamp")
    mart = mart.drop("loaded_until")
    is_new = F.coalesce(F.col("loaded_at") > since, F.lit(True))
    if play_log.where(is_new).isEmpty() and feature_log.where(is_new).isEmpty():
        return changed_days(mart, mart.limit(0))

    day = [F.col("listener_id").alias("_listener"), F.to_date("played_at").alias("_day")]
    retuned = changed_features(G.stage_parsed_features(features.where(~is_new)), staged)
    touched = plays.where(is_new).select(*day).union(plays.join(retuned, "track_id", "leftsemi").select(*day)).distinct().checkpoint()
    on_touched = F.col("listener_id").eqNullSafe(F.col("_listener")) & F.to_date("played_at").eqNullSafe(F.col("_day"))
    # All rows of one play share its time, so whole days can be picked before loads are compared.
    rebuilt = M.fct_daily_listening(E.enrich_plays(G.stage_parsed_plays(plays.join(touched, on_touched, "leftsemi")), staged)).checkpoint()
    kept = mart.join(touched, F.col("listener_id").eqNullSafe(F.col("_listener")) & F.col("play_date").eqNullSafe(F.col("_day")), "leftanti")
    write_history_version(kept.unionByName(rebuilt).withColumn("loaded_until", F.lit(until).cast("timestamp")), root)
    return changed_days(mart, rebuilt)
