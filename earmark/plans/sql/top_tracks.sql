, tracks AS (
  SELECT listener_id, track_id, track_name, artist_name, album_name, duration_ms, is_explicit,
    danceability, energy, valence, tempo, acousticness, instrumentalness, mood,
    count(*) AS play_count, min(played_at) AS first_played_at, max(played_at) AS last_played_at
  FROM enriched WHERE track_id IS NOT NULL
  GROUP BY ALL
)
SELECT listener_id, rank, track_id, track_name, artist_name, play_count, mood, energy, valence
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY listener_id
      ORDER BY play_count DESC, track_id NULLS LAST, first_played_at NULLS LAST, last_played_at NULLS LAST,
        track_name NULLS LAST, artist_name NULLS LAST, album_name NULLS LAST, duration_ms NULLS LAST,
        is_explicit NULLS LAST, energy NULLS LAST, valence NULLS LAST, danceability NULLS LAST,
        tempo NULLS LAST, acousticness NULLS LAST, instrumentalness NULLS LAST) AS INTEGER) AS rank
  FROM tracks)
WHERE rank <= 20
