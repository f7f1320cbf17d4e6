SELECT listener_id, artist_id, artist_name,
  count(*) AS total_plays,
  count(DISTINCT track_id) AS unique_tracks,
  count(DISTINCT play_date) AS days_listened,
  sum(duration_ms) / 60000.0 AS total_minutes,
  avg(danceability) AS avg_danceability,
  avg(energy) AS avg_energy,
  avg(valence) AS avg_valence,
  avg(tempo) AS avg_tempo,
  avg(popularity) AS avg_track_popularity,
  min(played_at) AS first_listened_at,
  max(played_at) AS last_listened_at
FROM enriched
WHERE artist_id IS NOT NULL
GROUP BY listener_id, artist_id, artist_name
