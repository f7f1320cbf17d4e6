, snaps AS (
  SELECT * FROM (VALUES
    (1, TIMESTAMP '2024-02-01 00:00:00', '2024-02-01T00:00:00+00:00'),
    (2, TIMESTAMP '2024-03-01 00:00:00', '2024-03-01T00:00:00+00:00'),
    (3, TIMESTAMP '2024-04-01 00:00:00', '2024-04-01T00:00:00+00:00')) AS t(k, a, a_text)
),
plays_k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, s.k, s.a, s.a_text, row_number() OVER (
        PARTITION BY s.k, p.listener_id, p.played_at_text, p.track_id
        ORDER BY p.loaded_at DESC, p.batch_id DESC, p.raw_data DESC) AS rn
    FROM parsed_plays p JOIN snaps s ON p.loaded_at <= s.a)
  WHERE rn = 1
),
features_k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, s.k, row_number() OVER (
        PARTITION BY s.k, f.track_id ORDER BY f.loaded_at DESC, f.batch_id DESC, f.raw_data DESC) AS rn
    FROM parsed_features f JOIN snaps s ON f.loaded_at <= s.a)
  WHERE rn = 1
),
stats AS (
  SELECT p.k, p.a, p.a_text, p.listener_id, p.artist_id,
    arg_max(p.artist_name, struct_pack(t := p.played_at, n := p.artist_name)) FILTER (WHERE p.artist_name IS NOT NULL) AS artist_name,
    count(*) AS total_plays,
    count(DISTINCT p.track_id) AS unique_tracks,
    count(DISTINCT CAST(p.played_at AS DATE)) AS days_listened,
    sum(p.duration_ms) / 60000.0 AS total_minutes,
    avg(f.danceability) AS avg_danceability,
    avg(f.energy) AS avg_energy,
    avg(f.valence) AS avg_valence,
    avg(f.tempo) AS avg_tempo,
    avg(p.popularity) AS avg_track_popularity,
    min(p.played_at) AS first_listened_at,
    max(p.played_at) AS last_listened_at
  FROM plays_k p LEFT JOIN features_k f ON f.k = p.k AND f.track_id = p.track_id
  WHERE p.artist_id IS NOT NULL
  GROUP BY p.k, p.a, p.a_text, p.listener_id, p.artist_id
),
flagged AS (
  SELECT *, lag(struct_pack(total_plays, unique_tracks, total_minutes)) OVER (
      PARTITION BY listener_id, artist_id ORDER BY k) AS prev_watched
  FROM stats
),
versions AS (
  SELECT listener_id, artist_id, artist_name, total_plays, unique_tracks, days_listened, total_minutes,
    avg_danceability, avg_energy, avg_valence, avg_tempo, avg_track_popularity,
    first_listened_at, last_listened_at,
    md5(CAST(listener_id AS VARCHAR) || '|' || artist_id || '|' || a_text) AS version_id,
    a AS valid_from,
    lead(a) OVER (PARTITION BY listener_id, artist_id ORDER BY k) AS valid_to
  FROM flagged
  WHERE prev_watched IS NULL OR prev_watched IS DISTINCT FROM struct_pack(total_plays, unique_tracks, total_minutes)
)
SELECT * FROM versions
