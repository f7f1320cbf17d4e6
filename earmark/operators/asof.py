"""As-of joins: each event with what was known about its subject at that time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    values: Sequence[str],
    best: Sequence[str],
    event_id: Sequence[str],
) -> DataFrame:
    """Add ``current`` and ``latest`` to every event: its key's version at or before ``event_time``, and the last of all.

    Both are structs of ``version_time`` and ``values``, or NULL where there is no
    such version. Of several versions at one instant the greatest by ``best``
    counts, NULLs lowest. Every event stays once.

    There is no range join: a key's versions are gathered into one sorted array, so
    the join is on the key alone, and adaptive execution can split a key with very
    many events over tasks. The array has one entry for each time that the key's
    subject was fetched. Events without a key get one of their own from
    ``event_id``, so that they spread as well.
    """
    known = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    ranked = F.max(F.struct(*best, *[c for c in values if c not in best])).alias("_v")
    known = known.groupBy(F.col(key).alias("_key"), F.col(version_time).alias("_at")).agg(ranked)
    entry = F.struct(F.col("_at").alias(version_time), *[F.col(f"_v.{c}").alias(c) for c in values])
    histories = known.groupBy("_key").agg(F.array_sort(F.collect_list(entry)).alias("_versions"))

    def not_later(version: Column) -> Column:
        return version[version_time] <= F.col(event_time)

    unmatched = F.concat(F.lit("\u0000"), F.xxhash64(*event_id).cast("string"))
    joined = events.withColumn("_key", F.coalesce(F.col(key), unmatched)).join(histories, "_key", "left")
    return joined.withColumns(
        {"current": F.try_element_at(F.filter("_versions", not_later), F.lit(-1)), "latest": F.try_element_at("_versions", F.lit(-1))}
    ).drop("_key", "_versions")


def plays_with_artist_profile(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each staged play with its artist's popularity and followers when it was played, and today's followers.

    Profiles whose fetch time can't be read are ignored. A play without an artist
    or a readable time, or from before the artist's first profile, has none.
    """
    fetched = profiles.withColumn("profile_at", F.col("extracted_at").try_cast("timestamp"))
    found = as_of_join(
        plays, fetched, "artist_id", "played_at", "profile_at", ("popularity", "followers"), best=("followers", "popularity"), event_id=("listener_id", "played_at_text")
    )
    return found.select(
        "listener_id",
        "played_at_text",
        "track_id",
        "played_at",
        "artist_id",
        F.col("current.profile_at").alias("profile_at"),
        F.col("current.popularity").alias("artist_popularity"),
        F.col("current.followers").alias("artist_followers"),
        F.col("latest.followers").alias("latest_followers"),
    )
