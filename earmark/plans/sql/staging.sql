-- Shared CTEs: typed raw rows, latest load per play and per track, enriched plays.
WITH
parsed_plays AS (
  SELECT
    listener_id,
    json_extract_string(raw_data, '$.played_at') AS played_at_text,
    TRY_CAST(json_extract_string(raw_data, '$.played_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS played_at,
    json_extract_string(raw_data, '$.track_id') AS track_id,
    json_extract_string(raw_data, '$.track_name') AS track_name,
    CAST(round(TRY_CAST(json_extract_string(raw_data, '$.duration_ms') AS DECIMAL(38,6))) AS BIGINT) AS duration_ms,
    TRY_CAST(json_extract_string(raw_data, '$.explicit') AS BOOLEAN) AS is_explicit,
    CAST(round(TRY_CAST(json_extract_string(raw_data, '$.popularity') AS DECIMAL(38,6))) AS BIGINT) AS popularity,
    json_extract_string(raw_data, '$.album_id') AS album_id,
    json_extract_string(raw_data, '$.album_name') AS album_name,
    json_extract_string(raw_data, '$.artist_id') AS artist_id,
    json_extract_string(raw_data, '$.artist_name') AS artist_name,
    loaded_at AT TIME ZONE 'UTC' AS loaded_at,
    batch_id,
    raw_data
  FROM play_log
),
staged_plays AS (
  SELECT * EXCLUDE (rn, batch_id, raw_data) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listener_id, played_at_text, track_id
      ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC) AS rn
    FROM parsed_plays)
  WHERE rn = 1
),
parsed_features AS (
  SELECT
    json_extract_string(raw_data, '$.track_id') AS track_id,
    TRY_CAST(json_extract_string(raw_data, '$.danceability') AS DOUBLE) AS danceability,
    TRY_CAST(json_extract_string(raw_data, '$.energy') AS DOUBLE) AS energy,
    CAST(round(TRY_CAST(json_extract_string(raw_data, '$.key') AS DECIMAL(38,6))) AS BIGINT) AS musical_key,
    TRY_CAST(json_extract_string(raw_data, '$.loudness') AS DOUBLE) AS loudness,
    CAST(round(TRY_CAST(json_extract_string(raw_data, '$.mode') AS DECIMAL(38,6))) AS BIGINT) AS mode,
    TRY_CAST(json_extract_string(raw_data, '$.speechiness') AS DOUBLE) AS speechiness,
    TRY_CAST(json_extract_string(raw_data, '$.acousticness') AS DOUBLE) AS acousticness,
    TRY_CAST(json_extract_string(raw_data, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
    TRY_CAST(json_extract_string(raw_data, '$.liveness') AS DOUBLE) AS liveness,
    TRY_CAST(json_extract_string(raw_data, '$.valence') AS DOUBLE) AS valence,
    TRY_CAST(json_extract_string(raw_data, '$.tempo') AS DOUBLE) AS tempo,
    CAST(round(TRY_CAST(json_extract_string(raw_data, '$.time_signature') AS DECIMAL(38,6))) AS BIGINT) AS time_signature,
    loaded_at AT TIME ZONE 'UTC' AS loaded_at,
    batch_id,
    raw_data
  FROM feature_log
),
staged_features AS (
  SELECT * EXCLUDE (rn, batch_id, raw_data) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY track_id ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC) AS rn
    FROM parsed_features)
  WHERE rn = 1
),
enriched AS (
  SELECT
    p.listener_id, p.played_at_text, p.played_at, p.track_id, p.track_name, p.duration_ms,
    p.is_explicit, p.popularity, p.album_id, p.album_name, p.artist_id, p.artist_name,
    f.danceability, f.energy, f.valence, f.tempo, f.acousticness, f.instrumentalness,
    f.speechiness, f.liveness, f.loudness,
    CASE
      WHEN f.valence >= 0.6 AND f.energy >= 0.6 THEN 'happy'
      WHEN f.valence >= 0.6 AND f.energy < 0.6 THEN 'peaceful'
      WHEN f.valence < 0.4 AND f.energy >= 0.6 THEN 'angry'
      WHEN f.valence < 0.4 AND f.energy < 0.4 THEN 'sad'
      ELSE 'neutral'
    END AS mood,
    CAST(p.played_at AS DATE) AS play_date,
    CAST(hour(p.played_at) AS INTEGER) AS play_hour,
    CAST(dayofweek(p.played_at) AS INTEGER) AS play_day_of_week
  FROM staged_plays p
  LEFT JOIN staged_features f ON p.track_id = f.track_id
),
sessionized AS (
  SELECT *, sum(is_new_session) OVER (
      PARTITION BY listener_id
      ORDER BY played_at NULLS FIRST, track_id NULLS FIRST, played_at_text
      ROWS UNBOUNDED PRECEDING) AS session_id
  FROM (
    SELECT *, CASE
        WHEN seq = 1 THEN 1
        WHEN floor(epoch(played_at) / 60) - floor(epoch(prev_played_at) / 60) > 30 THEN 1
        ELSE 0 END AS is_new_session
    FROM (
      SELECT *, lag(played_at) OVER (
          PARTITION BY listener_id
          ORDER BY played_at NULLS FIRST, track_id NULLS FIRST, played_at_text) AS prev_played_at,
        row_number() OVER (
          PARTITION BY listener_id
          ORDER BY played_at NULLS FIRST, track_id NULLS FIRST, played_at_text) AS seq
      FROM enriched))
)
