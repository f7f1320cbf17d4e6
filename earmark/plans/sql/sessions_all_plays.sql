, ordered AS (
  SELECT *, lag(played_at) OVER w AS prev_played_at, row_number() OVER w AS pos
  FROM enriched
  WINDOW w AS (ORDER BY played_at NULLS FIRST, listener_id, track_id NULLS FIRST, played_at_text)
),
seq_plays AS (
  SELECT *, sum(CASE WHEN prev_played_at IS NULL
                       OR floor(epoch(played_at) / 60) - floor(epoch(prev_played_at) / 60) > 30
                     THEN 1 ELSE 0 END) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS session_id
  FROM ordered
)
, mood_rank AS (
  SELECT session_id, mood,
    row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, mood) AS rk
  FROM seq_plays GROUP BY session_id, mood
),
firsts AS (
  SELECT session_id, artist_name, min(pos) AS first_pos
  FROM seq_plays WHERE artist_name IS NOT NULL GROUP BY session_id, artist_name
),
artist_lists AS (
  SELECT session_id, string_agg(artist_name, ', ' ORDER BY first_pos) AS artists
  FROM firsts GROUP BY session_id
),
totals AS (
  SELECT session_id,
    min(played_at) AS session_start, max(played_at) AS session_end,
    count(*) AS tracks_played, sum(duration_ms) / 60000.0 AS total_minutes,
    avg(energy) AS avg_energy, avg(valence) AS avg_valence,
    avg(danceability) AS avg_danceability, avg(tempo) AS avg_tempo,
    min(play_date) AS session_date, min(play_hour) AS session_start_hour
  FROM seq_plays GROUP BY session_id
)
SELECT CAST(t.session_id AS BIGINT) AS session_id, t.session_start, t.session_end, t.tracks_played, t.total_minutes,
  t.avg_energy, t.avg_valence, t.avg_danceability, t.avg_tempo,
  m.mood AS dominant_mood, coalesce(a.artists, '') AS artists,
  t.session_date, t.session_start_hour, CAST(hour(t.session_start) AS INTEGER) AS first_play_hour
FROM totals t
JOIN mood_rank m ON m.session_id = t.session_id AND m.rk = 1
LEFT JOIN artist_lists a ON a.session_id = t.session_id
