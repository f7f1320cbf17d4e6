, mood_rank AS (
  SELECT listener_id, play_date, mood,
    row_number() OVER (PARTITION BY listener_id, play_date ORDER BY count(*) DESC, mood) AS rk
  FROM enriched GROUP BY listener_id, play_date, mood
),
artist_rank AS (
  SELECT listener_id, play_date, artist_name,
    row_number() OVER (PARTITION BY listener_id, play_date ORDER BY count(*) DESC, artist_name) AS rk
  FROM enriched WHERE artist_name IS NOT NULL GROUP BY listener_id, play_date, artist_name
),
daily_totals AS (
  SELECT listener_id, play_date,
    count(*) AS tracks_played,
    count(DISTINCT track_id) AS unique_tracks,
    count(DISTINCT artist_id) AS unique_artists,
    sum(duration_ms) / 60000.0 AS total_minutes,
    avg(energy) AS avg_energy,
    avg(valence) AS avg_valence,
    avg(danceability) AS avg_danceability,
    avg(tempo) AS avg_tempo
  FROM enriched GROUP BY listener_id, play_date
),
daily AS (
  SELECT d.*, m.mood AS dominant_mood, a.artist_name AS top_artist
  FROM daily_totals d
  JOIN mood_rank m ON m.listener_id = d.listener_id AND m.play_date = d.play_date AND m.rk = 1
  LEFT JOIN artist_rank a ON a.listener_id = d.listener_id AND a.play_date = d.play_date AND a.rk = 1
)
SELECT * FROM daily
