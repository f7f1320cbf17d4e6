"""Jobs that publish several tables together: the playlist job and the dashboard."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark import schemas
from earmark.operators import marts as M
from earmark.operators import playlists as PL
from earmark.operators import reports as R
from earmark.operators import sessions as S
from earmark.operators.staging import latest_per_key
from earmark.session import list_dirs, path_exists, use_utc
from earmark.sources import loads as L
from earmark.sources import pages as P
from earmark.sources import raw as Raw
from earmark.sources import tables
from earmark.sources.store import materialize


def run_playlists(spark: SparkSession, landing_root: str, warehouse: str, run_time: dt.datetime | str) -> DataFrame:
    """Load landed playlist and content pages, then publish playlists, their contents and what changed.

    Returns one row per table with its row count. A rerun after a stop replaces its
    own load and the published tables, so it ends like one clean run.
    """
    use_utc(spark)
    extracted_at, load = Raw.as_utc(run_time).isoformat(), Raw.load_name(landing_root, run_time)
    playlist_pages, content_pages = tables.playlist_pages(spark, landing_root), tables.playlist_track_pages(spark, landing_root)
    logs = {
        "raw_playlists": ("playlists", L.playlist_pages_to_raw(playlist_pages, run_time, extracted_at), schemas.RAW_PLAYS),
        "raw_playlist_tracks": ("playlist_tracks", L.playlist_track_pages_to_raw(content_pages, run_time, extracted_at), schemas.RAW_LOG),
    }
    counts = []
    for name, (log, records, schema) in logs.items():
        Raw.append_raw(records, f"{warehouse}/raw/{log}", load)
        counts.append((name, Raw.read_raw(spark, f"{warehouse}/raw/{log}", schema).count()))

    entries = P.playlist_track_records(content_pages)
    published = {
        "latest_playlists": PL.latest_playlists(P.playlist_records(playlist_pages)),
        "latest_playlist_contents": PL.latest_playlist_contents(entries, content_pages),
        "playlist_track_changes": PL.playlist_track_changes(entries, content_pages),
    }
    counts += [(name, materialize(df, name, "table", f"{warehouse}/playlists").count()) for name, df in published.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# The table that is written last. A version without it is not complete, and no reader takes it.
COUNTS = "row_counts"


def dashboard_tables(enriched: DataFrame, publish: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> dict[str, DataFrame]:
    """Everything the dashboard shows, by table name, from one table of enriched plays.

    Each table goes through ``publish``; what that returns for the timeline is read for its means.
    """
    timeline = publish(R.listening_timeline(M.fct_daily_listening(enriched)), "listening_timeline")
    artists, tracks = M.dim_artists(enriched), M.dim_tracks(enriched)
    named = R.artist_audio_profile(artists).where(F.col("artist_name").isNotNull())
    others = {
        "timeline_kpis": R.timeline_kpis(timeline),
        "top_artists": R.top_artists(artists),
        "top_tracks": R.top_tracks(tracks),
        "track_mood_map": R.track_mood_map(tracks),
        "recent_sessions": R.recent_sessions(S.fct_listening_sessions(enriched)),
        "artist_picker": latest_per_key(named, ["listener_id", "artist_name"], [F.asc("rank")]),
    }
    return {"listening_timeline": timeline} | {name: publish(df, name) for name, df in others.items()}


def publish_dashboard(enriched: DataFrame, root: str) -> DataFrame:
    """Write all tables of the dashboard as the next version under ``root``; return their rows per listener.

    Readers keep the version before until the last table of this one is written, so
    they never see a mixture, also after a run that stopped midway. ``enriched``
    should be a stored table, since every table is built from it.
    """
    spark = enriched.sparkSession
    version = f"{root}/v={1 + max((int(d[2:]) for d in list_dirs(spark, root) if d.startswith('v=')), default=0)}"
    written = dashboard_tables(enriched, lambda df, name: materialize(df, name, "table", version))
    rows = [df.groupBy("listener_id").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "listener_id", "row_count") for name, df in written.items()]
    return materialize(reduce(DataFrame.unionByName, rows), COUNTS, "table", version)


def read_dashboard(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the newest complete version under ``root``."""
    versions = [int(d[2:]) for d in list_dirs(spark, root) if d.startswith("v=") and path_exists(spark, f"{root}/{d}/{COUNTS}/_SUCCESS")]
    if not versions:
        raise FileNotFoundError(f"no dashboard has been published under {root}")
    return spark.read.parquet(f"{root}/v={max(versions)}/{name}")


def pick_artist(spark: SparkSession, root: str, listener_id: int, artist_name: str) -> DataFrame:
    """The published audio profile of one of a listener's top artists, by name."""
    return read_dashboard(spark, root, "artist_picker").where((F.col("listener_id") == listener_id) & (F.col("artist_name") == artist_name))
