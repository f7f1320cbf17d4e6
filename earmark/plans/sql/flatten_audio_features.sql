WITH entries AS (
  SELECT request_id, unnest(audio_features) AS e, generate_subscripts(audio_features, 1) AS i
  FROM feature_pages
)
SELECT request_id, CAST(i - 1 AS INTEGER) AS entry_index, e.id AS track_id,
  e.danceability, e.energy, e."key" AS "key", e.loudness, e."mode" AS "mode", e.speechiness,
  e.acousticness, e.instrumentalness, e.liveness, e.valence, e.tempo, e.duration_ms, e.time_signature
FROM entries
WHERE e IS NOT NULL
