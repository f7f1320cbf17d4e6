SELECT listener_id, track_id, track_name, artist_name, album_name, duration_ms, is_explicit,
  danceability, energy, valence, tempo, acousticness, instrumentalness, mood,
  count(*) AS play_count,
  min(played_at) AS first_played_at,
  max(played_at) AS last_played_at
FROM enriched
WHERE track_id IS NOT NULL
GROUP BY ALL
