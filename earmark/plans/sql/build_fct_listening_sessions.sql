, mood_rank AS (
  SELECT listener_id, session_id, mood,
    row_number() OVER (PARTITION BY listener_id, session_id ORDER BY count(*) DESC, mood) AS rk
  FROM sessionized GROUP BY listener_id, session_id, mood
),
firsts AS (
  SELECT listener_id, session_id, artist_name, min(seq) AS first_seq
  FROM sessionized WHERE artist_name IS NOT NULL GROUP BY ALL
),
artist_lists AS (
  SELECT listener_id, session_id, string_agg(artist_name, ', ' ORDER BY first_seq) AS artists
  FROM firsts GROUP BY ALL
),
totals AS (
  SELECT listener_id, CAST(session_id AS BIGINT) AS session_id,
    min(played_at) AS session_start, max(played_at) AS session_end,
    count(*) AS tracks_played, sum(duration_ms) / 60000.0 AS total_minutes,
    avg(energy) AS avg_energy, avg(valence) AS avg_valence,
    avg(danceability) AS avg_danceability, avg(tempo) AS avg_tempo,
    min(play_date) AS session_date, min(play_hour) AS session_start_hour
  FROM sessionized GROUP BY listener_id, session_id
)
SELECT t.listener_id, t.session_id, t.session_start, t.session_end, t.tracks_played, t.total_minutes,
  t.avg_energy, t.avg_valence, t.avg_danceability, t.avg_tempo,
  m.mood AS dominant_mood, coalesce(a.artists, '') AS artists,
  t.session_date, t.session_start_hour, CAST(hour(t.session_start) AS INTEGER) AS first_play_hour
FROM totals t
JOIN mood_rank m ON m.listener_id = t.listener_id AND m.session_id = t.session_id AND m.rk = 1
LEFT JOIN artist_lists a ON a.listener_id = t.listener_id AND a.session_id = t.session_id
