"""Genres of primary artists and how a listener's genre mix changes by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earmark.operators.history import history_from_snapshots
from earmark.operators.staging import latest_per_key


def artist_genres(profiles: DataFrame) -> DataFrame:
    """Per artist id, the genres of its latest profile fetch, normalised.

    The latest fetch is the greatest ``extracted_at`` instant (ties: greatest
    name). Genres are trimmed of white space and lower-cased; empty strings
    and repeats are removed. Artists left with no genre are dropped.
    """
    p = profiles.withColumn("_at", F.col("extracted_at").try_cast("timestamp"))
    latest = latest_per_key(p, ("artist_id",), [F.col("_at").desc_nulls_last(), F.col("name").desc_nulls_last()])
    cleaned = F.array_distinct(
        F.filter(
            F.transform(F.coalesce(F.col("genres"), F.array()), lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+$", ""))),
            lambda g: g.isNotNull() & (g != ""),
        )
    )
    return latest.select("artist_id", cleaned.alias("genres")).where(F.size("genres") > 0)


def genre_evolution(enriched: DataFrame, genres: DataFrame, keys: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Per listener, UTC month and genre: plays of artists with that genre and
    their share of the listener's plays (of artists with any genre) that month.

    A play counts once for each genre of its artist.
    """
    plays = enriched.where(F.col("artist_id").isNotNull()).select(
        *keys, F.trunc(F.to_date("played_at"), "month").alias("month"), "artist_id"
    )
    tagged = plays.join(genres, "artist_id")
    per_genre = tagged.select(*keys, "month", F.explode("genres").alias("genre")).groupBy(*keys, "month", "genre").agg(
        F.count(F.lit(1)).alias("plays")
    )
    per_month = tagged.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("_total"))
    out = per_genre.join(per_month, [*keys, "month"])
    return out.select(*keys, "month", "genre", "plays", (F.col("plays") / F.col("_total")).alias("share"))


__all__ = ["artist_genres", "genre_evolution"]


ARTIST_WATCHED = ("name", "genres", "popularity", "followers")


def artist_profile_history(profiles: DataFrame) -> DataFrame:
    """Type 2 history of artist profiles (name, normalised genres, popularity,
    followers) across fetches, one snapshot per fetch instant."""
    norm = F.array_sort(
        F.array_distinct(
            F.filter(
                F.transform(F.coalesce(F.col("genres"), F.array()), lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+$", ""))),
                lambda g: g.isNotNull() & (g != ""),
            )
        )
    )
    snaps = profiles.select(
        "artist_id", "name", norm.alias("genres"), "popularity", "followers", F.col("extracted_at").try_cast("timestamp").alias("snapshot_at")
    ).where(F.col("snapshot_at").isNotNull())
    one = latest_per_key(snaps, ("artist_id", "snapshot_at"), [F.col("name").desc_nulls_last(), F.col("popularity").desc_nulls_last()])
    return history_from_snapshots(one, ("artist_id",), ARTIST_WATCHED)


def listener_genre_affinity(enriched: DataFrame, genres: DataFrame, keys: tuple[str, ...] = ("listener_id",)) -> DataFrame:
    """Per listener, each genre's plays over all time, its share and its rank.

    Plays count once per genre of their primary artist; the share divides by
    the listener's plays of artists with any genre. Ranks order by plays,
    then genre name.
    """
    tagged = enriched.where(F.col("artist_id").isNotNull()).select(*keys, "artist_id").join(genres, "artist_id")
    per_genre = tagged.select(*keys, F.explode("genres").alias("genre")).groupBy(*keys, "genre").agg(F.count(F.lit(1)).alias("plays"))
    totals = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy(*keys).orderBy(F.col("plays").desc(), F.col("genre").asc())
    out = per_genre.join(totals, list(keys))
    return out.select(
        *keys,
        F.row_number().over(w).alias("rank"),
        "genre",
        "plays",
        (F.col("plays") / F.col("_total")).alias("share"),
    )
