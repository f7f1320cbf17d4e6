"""Jobs that read whole landed tables and run the library's operators.

Each job takes a Spark session and ``root``, the folder holding the landed
tables (``play_log.parquet``, ``feature_log.parquet`` and so on), sets the
session time zone to UTC and returns a DataFrame. Jobs that own a table
(the four marts) write it, replaced in full, under the warehouse root and
return a scan of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earmark import schemas
from earmark.functions.timecols import utc_instant
from earmark.operators import asof as AO
from earmark.operators import audit as U
from earmark.operators import enrich as E
from earmark.operators import genres as GE
from earmark.operators import graph as GR
from earmark.operators import history as H
from earmark.operators import learning as ML
from earmark.operators import marts as M
from earmark.operators import matching as MT
from earmark.operators import neighbours as N
from earmark.operators import playlists as PL
from earmark.operators import quality as Q
from earmark.operators import refresh as RF
from earmark.operators import reports as R
from earmark.operators import requests as Rq
from earmark.operators import sketches as K
from earmark.operators import skips as SK
from earmark.operators import sessions as S
from earmark.operators import staging as G
from earmark.plans import daily as D
from earmark.plans import landing as LD
from earmark.plans import publishing as PB
from earmark.session import fresh_dir, is_dir, shared_dir, use_utc, warehouse_root
from earmark.sources import loads as L
from earmark.sources import pages as P
from earmark.sources import raw as Raw
from earmark.sources import tables
from earmark.sources.raw import load_name
from earmark.sources.store import replace_table
from earmark.streaming import ingest as ST


def _start(spark: SparkSession) -> None:
    use_utc(spark)
    shared_dir(spark)


def mart_path(spark: SparkSession, name: str) -> str:
    """Where the mart ``name`` of this application is written."""
    return f"{warehouse_root(spark)}/marts/{name}"


def staged(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Staged plays and staged audio features of ``root``."""
    return G.stage_plays(tables.play_log(spark, root)), G.stage_audio_features(tables.feature_log(spark, root))


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Staged plays of ``root`` joined to their features, with mood and time."""
    plays, features = staged(spark, root)
    return E.enrich_plays(plays, features)


# Staging and enrichment


def parse_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every raw play row cast to typed columns, repeats included."""
    _start(spark)
    return G.parse_plays(tables.play_log(spark, root))


def stage_plays(spark: SparkSession, root: str) -> DataFrame:
    """Typed plays, only the latest load of each play."""
    _start(spark)
    return G.stage_plays(tables.play_log(spark, root))


def stage_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Typed audio features, only the latest load of each track."""
    _start(spark)
    return G.stage_audio_features(tables.feature_log(spark, root))


def enrich_plays(spark: SparkSession, root: str) -> DataFrame:
    """Staged plays with their track's latest features, mood and UTC time."""
    _start(spark)
    return enriched(spark, root)


def track_moods(spark: SparkSession, root: str) -> DataFrame:
    """Mood of every track that has staged features."""
    _start(spark)
    return E.track_moods(G.stage_audio_features(tables.feature_log(spark, root)))


# Marts (each written as a table, replaced in full)


def build_dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist mart per listener, written to ``marts/dim_artists``."""
    _start(spark)
    return replace_table(M.dim_artists(enriched(spark, root)), mart_path(spark, "dim_artists"))


def build_dim_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track mart per listener, written to ``marts/dim_tracks``."""
    _start(spark)
    return replace_table(M.dim_tracks(enriched(spark, root)), mart_path(spark, "dim_tracks"))


def build_fct_daily_listening(spark: SparkSession, root: str) -> DataFrame:
    """Daily mart per listener, written to ``marts/fct_daily_listening``."""
    _start(spark)
    return replace_table(M.fct_daily_listening(enriched(spark, root)), mart_path(spark, "fct_daily_listening"))


def build_fct_listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session mart per listener, written to ``marts/fct_listening_sessions``."""
    _start(spark)
    return replace_table(S.fct_listening_sessions(enriched(spark, root)), mart_path(spark, "fct_listening_sessions"))


# Sessions

SESSION_COLUMNS = ("listener_id", "played_at_text", "played_at", "track_id")


def _session_plays(spark: SparkSession, root: str, *columns: str, previous: tuple[str, ...] = ()) -> DataFrame:
    """Staged plays with their sessions, and no more columns than named."""
    return S.sessionize(G.stage_plays(tables.play_log(spark, root)).select(*SESSION_COLUMNS, *columns), previous=previous)


def sessionize_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched play with its previous play time, new-session flag and session id."""
    _start(spark)
    s = _session_plays(spark, root)
    return s.select("listener_id", "played_at_text", "track_id", "played_at", "prev_played_at", "is_new_session", "session_id")


def sessions_all_plays(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over all plays as one sequence, with no listener key."""
    _start(spark)
    return S.sessions_all_plays(enriched(spark, root))


def sessions_elapsed_rule(spark: SparkSession, root: str) -> DataFrame:
    """Listener sessions split on more than 30 minutes of elapsed time."""
    _start(spark)
    return S.fct_listening_sessions(enriched(spark, root), rule="elapsed")




# Reports

PERIOD_END = "2024-04-01T00:00:00Z"
CURSOR_AFTER_MS = 1711238400000
CURSOR_BEFORE_MS = 1711843200000


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return M.fct_daily_listening(enriched(spark, root))


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return S.fct_listening_sessions(enriched(spark, root))


def listening_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's latest 90 days with plays, from the daily mart."""
    _start(spark)
    return R.listening_timeline(_daily(spark, root))


def timeline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily minutes, tracks and artists over each listener's timeline."""
    _start(spark)
    return R.timeline_kpis(R.listening_timeline(_daily(spark, root)))


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 20 most played artists."""
    _start(spark)
    return R.top_artists(M.dim_artists(enriched(spark, root)))


def artist_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Audio profile of each listener's top-20 artists."""
    _start(spark)
    return R.artist_audio_profile(M.dim_artists(enriched(spark, root)))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 20 most played tracks."""
    _start(spark)
    return R.top_tracks(M.dim_tracks(enriched(spark, root)))


def track_mood_map(spark: SparkSession, root: str) -> DataFrame:
    """Up to 500 of each listener's tracks with known energy."""
    _start(spark)
    return R.track_mood_map(M.dim_tracks(enriched(spark, root)))


def recent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 20 latest sessions."""
    _start(spark)
    return R.recent_sessions(_sessions(spark, root))


def library_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals per listener."""
    _start(spark)
    # Read by both the totals and the sessions: computed once.
    plays = G.stage_plays(tables.play_log(spark, root)).select(*SESSION_COLUMNS, "artist_id", "duration_ms").checkpoint()
    # Each session has one play that opens it.
    return R.library_totals(plays, S.sessionize(plays.select(*SESSION_COLUMNS)).where(F.col("is_new_session") == 1))


def top_artists_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 10 most played artists in the 28 days before April 2024."""
    _start(spark)
    return R.top_in_period(G.stage_plays(tables.play_log(spark, root)), "artist", PERIOD_END, 28, 10)


def top_tracks_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's 10 most played tracks in the 28 days before April 2024."""
    _start(spark)
    return R.top_in_period(G.stage_plays(tables.play_log(spark, root)), "track", PERIOD_END, 28, 10)


def mood_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each listener's plays per mood."""
    _start(spark)
    return R.mood_share(enriched(spark, root))


def audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's play-weighted audio profile."""
    _start(spark)
    return R.audio_profile(enriched(spark, root))


def mood_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Plays, means and dominant mood per listener, weekday and hour."""
    _start(spark)
    return R.mood_by_time(enriched(spark, root))


def recent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's newest 500 plays between two cursors (24 to 31 March 2024)."""
    _start(spark)
    return R.recent_plays(G.stage_plays(tables.play_log(spark, root)), CURSOR_AFTER_MS, CURSOR_BEFORE_MS, 500)


def monthly_listening_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Plays, minutes and distinct tracks by listener and month, with totals."""
    _start(spark)
    return R.monthly_listening_rollup(G.stage_plays(tables.play_log(spark, root)))


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per play count."""
    _start(spark)
    return R.session_length_histogram(_sessions(spark, root))


def listening_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's longest run of consecutive listening days."""
    _start(spark)
    return R.listening_streaks(G.stage_plays(tables.play_log(spark, root)))


def artist_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Artists played for the first time, per listener and week."""
    _start(spark)
    return R.artist_discovery(G.stage_plays(tables.play_log(spark, root)))


# Quality and audits


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven data checks with failure counts, written to ``marts/quality_report``."""
    _start(spark)
    plays, features = staged(spark, root)
    return replace_table(Q.quality_report(plays, features), mart_path(spark, "quality_report"))


def quality_failing_rows(spark: SparkSession, root: str) -> DataFrame:
    """The staged rows failing each data check."""
    _start(spark)
    plays, features = staged(spark, root)
    return Q.quality_failing_rows(plays, features)


def tracks_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Played tracks that still have no audio features."""
    _start(spark)
    plays, features = staged(spark, root)
    return Rq.tracks_missing_features(plays, features)


def feature_request_batches(spark: SparkSession, root: str) -> DataFrame:
    """Tracks missing features, chunked into requests of at most 100 ids."""
    _start(spark)
    plays, features = staged(spark, root)
    return Rq.feature_request_batches(Rq.tracks_missing_features(plays, features))


def unique_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct track ids across all raw play records."""
    _start(spark)
    return U.unique_track_ids(tables.play_log(spark, root))


def unique_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids of all credited artists across all raw play records."""
    _start(spark)
    return U.unique_artist_ids(tables.play_log(spark, root))


def raw_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per load batch of the raw play and feature logs."""
    _start(spark)
    return U.raw_load_counts(tables.play_log(spark, root), tables.feature_log(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw play rows by days between play and load."""
    _start(spark)
    return U.late_arrivals(tables.play_log(spark, root))


def load_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per play load batch: rows, repeated rows and first-seen plays."""
    _start(spark)
    return U.load_overlap(tables.play_log(spark, root))


def feature_changes(spark: SparkSession, root: str) -> DataFrame:
    """Audio-feature values that changed between loads of a track."""
    _start(spark)
    return U.feature_changes(tables.feature_log(spark, root))


def artist_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids that appear under more than one name."""
    _start(spark)
    return U.artist_name_conflicts(G.stage_plays(tables.play_log(spark, root)))


def track_metadata_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Track ids whose metadata differs between plays."""
    _start(spark)
    return U.track_metadata_conflicts(G.stage_plays(tables.play_log(spark, root)))


# Landed pages: flattening and loading into the raw logs

RUN_TIME = "2024-04-01T08:00:00Z"
RUN_EXTRACTED_AT = "2024-04-01T08:00:00+00:00"


def raw_log_path(spark: SparkSession, table: str) -> str:
    """Where the raw log ``table`` appended by the ingest jobs lives."""
    return f"{warehouse_root(spark)}/raw/{table}"


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    """Recently-played pages as flat play rows, one per item."""
    _start(spark)
    return P.play_records(tables.play_pages(spark, root))


def flatten_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Audio-feature responses as typed rows, one per non-NULL entry."""
    _start(spark)
    return P.feature_records(tables.feature_pages(spark, root))


def flatten_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Playlist list pages as typed playlist rows."""
    _start(spark)
    return P.playlist_records(tables.playlist_pages(spark, root))


def flatten_playlist_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Playlist content pages as typed entry rows with positions."""
    _start(spark)
    return P.playlist_track_records(tables.playlist_track_pages(spark, root))


def _ingest(spark: SparkSession, root: str, raw: DataFrame, table: str, schema) -> DataFrame:
    """Append the pages landed under ``root`` as one load, and return that load's rows."""
    path = raw_log_path(spark, table)
    Raw.append_raw(raw, path, load_name(root, RUN_TIME))
    return Raw.read_raw(spark, path, schema, load_name(root, RUN_TIME))


def ingest_play_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed recently-played pages to the raw play log; return the appended rows."""
    _start(spark)
    raw = L.play_pages_to_raw(tables.play_pages(spark, root), RUN_TIME, RUN_EXTRACTED_AT)
    return _ingest(spark, root, raw, "plays", schemas.RAW_PLAYS)


def ingest_feature_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed audio-feature responses to the raw feature log; return the appended rows."""
    _start(spark)
    raw = L.feature_pages_to_raw(tables.feature_pages(spark, root), RUN_TIME, RUN_EXTRACTED_AT)
    return _ingest(spark, root, raw, "features", schemas.RAW_LOG)


def ingest_playlist_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed playlist pages to the raw playlist log; return the appended rows."""
    _start(spark)
    raw = L.playlist_pages_to_raw(tables.playlist_pages(spark, root), RUN_TIME, RUN_EXTRACTED_AT)
    return _ingest(spark, root, raw, "playlists", schemas.RAW_PLAYS)


def ingest_playlist_track_pages(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed playlist content pages to the raw playlist-track log; return the appended rows."""
    _start(spark)
    raw = L.playlist_track_pages_to_raw(tables.playlist_track_pages(spark, root), RUN_TIME, RUN_EXTRACTED_AT)
    return _ingest(spark, root, raw, "playlist_tracks", schemas.RAW_LOG)


# The last pages of the first attempt; those that landed later come with the retry.
FIRST_ATTEMPT_UNTIL = "2024-04-01T07:08:00Z"


def register_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed pages in two attempts, and list each load's records after the first and after the retry."""
    _start(spark)
    raw_root = fresh_dir(spark, "register_loads")
    first = LD.load_landed_pages(spark, root, raw_root, RUN_TIME, FIRST_ATTEMPT_UNTIL).withColumnRenamed("records", "first_records").checkpoint()
    retried = LD.load_landed_pages(spark, root, raw_root, RUN_TIME)
    joined = retried.join(first, ["source", "load_date"], "left").na.fill(0, ["first_records"])
    return joined.select("source", "load_date", "first_records", "records")


def load_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Append fetched artist profiles and landed tracks to the raw artist and track logs; return the appended rows."""
    _start(spark)
    artists = L.artist_profiles_to_raw(tables.artist_profiles(spark, root), RUN_TIME)
    tracks = L.landed_tracks_to_raw(tables.play_pages(spark, root), RUN_TIME, RUN_EXTRACTED_AT)
    return _ingest(spark, root, artists, "artists", schemas.RAW_LOG).unionByName(_ingest(spark, root, tracks, "tracks", schemas.RAW_LOG))


def reconcile_landed_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays that only the landed pages or only the raw play log holds."""
    _start(spark)
    landed = P.play_records(tables.play_pages(spark, root)).withColumn("played_at", F.col("played_at").try_cast("timestamp"))
    return U.reconcile_plays(landed, G.parse_plays(tables.play_log(spark, root)))


# Playlists


def latest_playlists(spark: SparkSession, root: str) -> DataFrame:
    """The latest fetched state of every playlist."""
    _start(spark)
    return PL.latest_playlists(P.playlist_records(tables.playlist_pages(spark, root)))


def _playlist_entries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Playlist entries, and the pages that they were fetched with."""
    pages = tables.playlist_track_pages(spark, root)
    return P.playlist_track_records(pages), pages


def latest_playlist_contents(spark: SparkSession, root: str) -> DataFrame:
    """Each playlist's entries as of its latest fetch."""
    _start(spark)
    return PL.latest_playlist_contents(*_playlist_entries(spark, root))


def playlist_track_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added or removed between each playlist's two latest fetches."""
    _start(spark)
    return PL.playlist_track_changes(*_playlist_entries(spark, root))


def playlist_listening_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each playlist its listener plays."""
    _start(spark)
    playlists = PL.latest_playlists(P.playlist_records(tables.playlist_pages(spark, root)))
    contents = PL.latest_playlist_contents(*_playlist_entries(spark, root))
    return PL.playlist_listening_overlap(playlists, contents, G.stage_plays(tables.play_log(spark, root)))


def playlist_mood_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mood mix of each playlist's current entries."""
    _start(spark)
    contents = PL.latest_playlist_contents(*_playlist_entries(spark, root))
    return PL.playlist_mood_profile(contents, E.track_moods(G.stage_audio_features(tables.feature_log(spark, root))))


def playlist_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten tracks for each playlist that its listener plays together with it but hasn't added."""
    _start(spark)
    playlists = PL.latest_playlists(P.playlist_records(tables.playlist_pages(spark, root)))
    return PL.playlist_suggestions(playlists, PL.latest_playlist_contents(*_playlist_entries(spark, root)), _session_plays(spark, root))


# History

SNAPSHOT_TIMES = ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z", "2024-04-01T00:00:00Z")


def monthly_history(spark: SparkSession, root: str, history_root: str) -> DataFrame:
    """Snapshots at the start of February, March and April 2024, each over the
    raw rows loaded by then, merged into the history under ``history_root``."""
    # Parse and compare the loads once; every snapshot picks those that were the latest at its time.
    plays = G.with_superseded(G.parse_plays_with_raw(tables.play_log(spark, root)), G.PLAY_KEY)
    features = G.with_superseded(G.parse_audio_features(tables.feature_log(spark, root), keep=("loaded_at", "batch_id", "raw_data")), ("track_id",))
    loads = fresh_dir(spark, "monthly_history")
    plays, features = replace_table(plays, f"{loads}/plays"), replace_table(features, f"{loads}/features")
    result = None
    for as_of in SNAPSHOT_TIMES:
        cutoff = utc_instant(as_of)
        e = E.enrich_plays(G.latest_as_of(plays, cutoff), G.latest_as_of(features, cutoff))
        result = H.snapshot(spark, history_root, H.artist_statistics(e), as_of)
    return result


def snapshot_listening_habits(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of listener-artist statistics over three monthly snapshots."""
    _start(spark)
    return monthly_history(spark, root, fresh_dir(spark, "history"))


def taste_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Change in a listener's plays and minutes of an artist between history versions."""
    _start(spark)
    return H.taste_evolution(monthly_history(spark, root, fresh_dir(spark, "history")))


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job at 2024-04-01 08:00 UTC over the landed pages and logs of ``root``."""
    _start(spark)
    return D.run_daily(spark, root, fresh_dir(spark, "daily_run"), RUN_TIME, base_logs_root=root)


# Sketches


def approx_daily_unique_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners per UTC day."""
    _start(spark)
    return K.approx_daily_unique_listeners(G.stage_plays(tables.play_log(spark, root)))


def approx_track_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listeners of every track."""
    _start(spark)
    return K.approx_track_listeners(G.stage_plays(tables.play_log(spark, root)))


def approx_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each listener's session minutes."""
    _start(spark)
    return K.approx_minutes_quantiles(_sessions(spark, root))


def heavy_hitter_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks with at least half a percent of all plays."""
    _start(spark)
    return K.heavy_hitter_tracks(G.stage_plays(tables.play_log(spark, root)))


def sampled_plays(spark: SparkSession, root: str) -> DataFrame:
    """A uniform one-percent sample of staged plays."""
    _start(spark)
    return K.sampled_plays(G.stage_plays(tables.play_log(spark, root)))


# Graphs


def track_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of direct track-to-track transitions within sessions."""
    _start(spark)
    return GR.track_transitions(_session_plays(spark, root, previous=("track_id",)))


def track_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of tracks in the transition graph."""
    _start(spark)
    transitions = GR.track_transitions(_session_plays(spark, root, previous=("track_id",))).checkpoint()
    return GR.pagerank(transitions).withColumnRenamed("from_track_id", "track_id")


def artist_communities(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of artists played together in at least three sessions."""
    _start(spark)
    return GR.artist_communities(_session_plays(spark, root, "artist_id"))


# Genres and models


def genre_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of each listener's plays per genre of the primary artist."""
    _start(spark)
    return GE.genre_evolution(enriched(spark, root), GE.artist_genres(tables.artist_profiles(spark, root)))


def mood_from_features(spark: SparkSession, root: str) -> DataFrame:
    """Predicted mood of tracks whose valence or energy is missing."""
    _start(spark)
    return ML.mood_from_features(G.stage_audio_features(tables.feature_log(spark, root)))


def listener_taste_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Listeners clustered by audio profile and mood mix."""
    _start(spark)
    return ML.listener_taste_clusters(enriched(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unplayed tracks recommended to each listener from everyone's play counts."""
    _start(spark)
    return ML.track_recommendations(G.stage_plays(tables.play_log(spark, root)))


# Streams


def stream_ingest_plays(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed recently-played page files of ``root`` into a raw play log as a stream."""
    _start(spark)
    run = fresh_dir(spark, "stream_ingest_plays")
    table = f"{root}/play_pages.parquet"
    landing, files = (table, None) if is_dir(spark, table) else (root, "play_pages*.parquet")
    return ST.stream_ingest_plays(spark, landing, f"{run}/log", f"{run}/checkpoint", file_glob=files)


# Further histories


def playlist_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of each listener's playlists across fetch dates."""
    _start(spark)
    return PL.playlist_history(P.playlist_records(tables.playlist_pages(spark, root)))


def artist_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of artist profiles across fetches."""
    _start(spark)
    return GE.artist_profile_history(tables.artist_profiles(spark, root))


def mood_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each mood follows another within a listener's sessions."""
    _start(spark)
    plays = enriched(spark, root).select(*SESSION_COLUMNS, "mood")
    return GR.mood_transitions(S.sessionize(plays, previous=("mood",)))


def listening_clock(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's plays and share of plays per UTC hour of the day."""
    _start(spark)
    return R.listening_clock(enriched(spark, root))


def listener_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's genres ranked by all-time plays, with their share."""
    _start(spark)
    return GE.listener_genre_affinity(enriched(spark, root), GE.artist_genres(tables.artist_profiles(spark, root)))


# Artists over time and tracks that sound alike


def plays_with_artist_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each play with its artist's popularity and followers as known when it was played, and today's followers."""
    _start(spark)
    return AO.plays_with_artist_profile(G.stage_plays(tables.play_log(spark, root)), tables.artist_profiles(spark, root))


def similar_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten tracks that sound most like each track, by danceability, energy, valence and tempo."""
    _start(spark)
    return N.similar_tracks(G.stage_audio_features(tables.feature_log(spark, root)))


# Incremental refresh

REFRESHED_UNTIL = "2024-03-25T00:00:00Z"


def refresh_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """Listener days that the loads since 25 March 2024 add to the daily mart or change in it."""
    _start(spark)
    mart, plays, features = fresh_dir(spark, "refresh_daily_mart"), tables.play_log(spark, root), tables.feature_log(spark, root)
    earlier = F.col("loaded_at") <= utc_instant(REFRESHED_UNTIL)
    RF.refresh_daily_mart(plays.where(earlier), features.where(earlier), mart)
    return RF.refresh_daily_mart(plays, features, mart)


def track_skip_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each track is cut short by its listener's next play."""
    _start(spark)
    return SK.track_skip_rates(G.stage_plays(tables.play_log(spark, root)))


# Jobs that publish several tables


def playlist_run(spark: SparkSession, root: str) -> DataFrame:
    """The playlist job at 2024-04-01 08:00 UTC: load landed playlist pages and publish three tables; their row counts."""
    _start(spark)
    return PB.run_playlists(spark, root, fresh_dir(spark, "playlist_run"), RUN_TIME)


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dashboard's seven tables at once; their rows per listener."""
    _start(spark)
    run = fresh_dir(spark, "publish_dashboard")
    return PB.publish_dashboard(replace_table(enriched(spark, root), f"{run}/enriched_plays"), f"{run}/dashboard")


def request_track_features(spark: SparkSession, root: str) -> DataFrame:
    """Request audio features for every landed track, at most 100 a request, and tell which were answered."""
    _start(spark)
    landed = Rq.landed_track_ids(P.play_records(tables.play_pages(spark, root)))
    requests = replace_table(Rq.feature_request_batches(landed), f"{fresh_dir(spark, 'request_track_features')}/feature_requests")
    return Rq.answered_requests(requests, P.feature_records(tables.feature_pages(spark, root)))


def identify_local_plays(spark: SparkSession, root: str) -> DataFrame:
    """Which catalogue track each play of a local file most likely is."""
    _start(spark)
    return MT.identify_local_plays(G.stage_plays(tables.play_log(spark, root)))
