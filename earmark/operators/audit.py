"""Audits of the raw logs: load counts, lateness, overlap between loads,
changed audio features and conflicting names or metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.staging import PLAY_KEY, parse_audio_features, parse_play_artist_ids, parse_plays

WATCHED_FEATURES = ("danceability", "energy", "valence", "tempo")


def load_counts(raw: DataFrame, source: str) -> DataFrame:
    """Rows per load batch of one raw log, with the batch's load time range."""
    return raw.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).select(F.lit(source).alias("source"), "batch_id", "rows", "first_loaded_at", "last_loaded_at")


def raw_load_counts(play_log: DataFrame, feature_log: DataFrame) -> DataFrame:
    """Per-batch row counts of the play and feature logs."""
    return load_counts(play_log, "play_log").unionByName(load_counts(feature_log, "feature_log"))


def late_arrivals(play_log: DataFrame) -> DataFrame:
    """Raw play rows by whole days between play and load (negative if a clock is wrong)."""
    p = parse_plays(play_log).where(F.col("played_at").isNotNull())
    days_late = F.floor((F.unix_micros("loaded_at") - F.unix_micros("played_at")) / F.lit(86_400_000_000)).alias("days_late")
    return p.groupBy(days_late).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("listener_id").alias("listeners"))


def load_overlap(play_log: DataFrame) -> DataFrame:
    """Per batch: rows, rows repeating a play loaded earlier, and plays seen first here."""
    p = parse_plays(play_log)
    first_load = F.min("loaded_at").over(Window.partitionBy(*PLAY_KEY))
    p = p.withColumn("_first", first_load)
    key = F.struct(*[F.col(c) for c in PLAY_KEY])
    return p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") > F.col("_first")).alias("repeat_rows"),
        F.count_distinct(F.when(F.col("loaded_at") == F.col("_first"), key)).alias("new_plays"),
    )


def feature_changes(feature_log: DataFrame) -> DataFrame:
    """Watched feature values that differ from the previous load of the same track."""
    rows = parse_audio_features(feature_log.distinct(), keep=("loaded_at", "batch_id", "raw_data")).where(F.col("track_id").isNotNull())
    w = Window.partitionBy("track_id").orderBy("loaded_at", "batch_id", "raw_data")
    rows = rows.withColumn("prev_loaded_at", F.lag("loaded_at").over(w))
    for c in WATCHED_FEATURES:
        rows = rows.withColumn(f"_prev_{c}", F.lag(c).over(w))
    changes = F.array(
        *[
            F.when(
                ~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
                F.struct(F.lit(c).alias("feature"), F.col(f"_prev_{c}").alias("old_value"), F.col(c).alias("new_value")),
            )
            for c in WATCHED_FEATURES
        ]
    )
    exploded = rows.where(F.col("prev_loaded_at").isNotNull()).select(
        "track_id", "loaded_at", "prev_loaded_at", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("ch")
    )
    return exploded.select("track_id", "loaded_at", "ch.feature", "prev_loaded_at", "ch.old_value", "ch.new_value")


def artist_name_conflicts(plays: DataFrame) -> DataFrame:
    """Artist ids seen under two or more names (byte-wise), with the latest name."""
    named = plays.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    per_name = named.groupBy("artist_id", "artist_name").agg(F.max("played_at").alias("_last"))
    return (
        per_name.groupBy("artist_id")
        .agg(
            F.array_sort(F.collect_list("artist_name")).alias("names"),
            F.count(F.lit(1)).alias("n_names"),
            F.max(F.struct(F.col("_last"), F.col("artist_name"))).getField("artist_name").alias("latest_name"),
        )
        .where(F.col("n_names") >= 2)
    )


def track_metadata_conflicts(plays: DataFrame) -> DataFrame:
    """Track ids with more than one combination of descriptive metadata."""
    cols = ["track_name", "artist_name", "album_name", "duration_ms", "is_explicit"]
    combos = plays.where(F.col("track_id").isNotNull()).select("track_id", *cols).distinct()
    return (
        combos.groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("track_name")).alias("names"))
        .where(F.col("versions") > 1)
    )


def unique_track_ids(play_log: DataFrame) -> DataFrame:
    """Distinct track ids over all raw play records, without NULL or ''."""
    return parse_plays(play_log).select("track_id").where(F.col("track_id").isNotNull() & (F.col("track_id") != "")).distinct()


def unique_artist_ids(play_log: DataFrame) -> DataFrame:
    """Distinct ids of every credited artist over all raw play records."""
    ids = parse_play_artist_ids(play_log).select(F.explode("artist_ids").alias("artist_id"))
    return ids.where(F.col("artist_id").isNotNull()).distinct()


def reconcile_plays(landed: DataFrame, logged: DataFrame) -> DataFrame:
    """Plays that only the landed pages or only the raw log holds, with the side they are ``missing_from``.

    Both sides need listener_id, played_at and track_id; repeats and the spelling of
    a time don't matter, a NULL track is a value of its own, and plays without a
    readable time are left out. Each listener is compared from their earliest to
    their latest landed play. Both sides are counted together in one grouping, so
    neither is ever joined with the other play by play.
    """
    key = ["listener_id", "played_at", "track_id"]
    landed = landed.select(*key).where(F.col("played_at").isNotNull())
    spans = landed.groupBy("listener_id").agg(F.min("played_at").alias("_from"), F.max("played_at").alias("_to"))
    logged = logged.select(*key).join(spans, "listener_id").where(F.col("played_at").between(F.col("_from"), F.col("_to"))).select(*key)
    both = landed.withColumn("_landed", F.lit(True)).unionByName(logged.withColumn("_landed", F.lit(False)))
    sides = both.groupBy(*key).agg(F.bool_or("_landed").alias("_in_pages"), F.bool_and("_landed").alias("_only_pages"))
    missing = F.when(F.col("_only_pages"), "log").when(~F.col("_in_pages"), "pages")
    return sides.withColumn("missing_from", missing).where(F.col("missing_from").isNotNull()).select(*key, "missing_from")
