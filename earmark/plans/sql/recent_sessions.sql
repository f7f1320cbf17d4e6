, session_totals AS (
  SELECT listener_id, CAST(session_id AS BIGINT) AS session_id,
    min(played_at) AS session_start, count(*) AS tracks_played,
    sum(duration_ms) / 60000.0 AS total_minutes
  FROM sessionized GROUP BY listener_id, session_id
),
session_moods AS (
  SELECT listener_id, CAST(session_id AS BIGINT) AS session_id, mood,
    row_number() OVER (PARTITION BY listener_id, session_id ORDER BY count(*) DESC, mood) AS rk
  FROM sessionized GROUP BY listener_id, session_id, mood
),
session_artists AS (
  SELECT listener_id, CAST(session_id AS BIGINT) AS session_id,
    string_agg(artist_name, ', ' ORDER BY first_seq) AS artists
  FROM (SELECT listener_id, session_id, artist_name, min(seq) AS first_seq
        FROM sessionized WHERE artist_name IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT t.listener_id, t.session_id, t.session_start, t.tracks_played, t.total_minutes,
  m.mood AS dominant_mood, coalesce(a.artists, '') AS artists
FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY session_start DESC, session_id DESC) AS rk
  FROM session_totals) t
JOIN session_moods m ON m.listener_id = t.listener_id AND m.session_id = t.session_id AND m.rk = 1
LEFT JOIN session_artists a ON a.listener_id = t.listener_id AND a.session_id = t.session_id
WHERE t.rk <= 20
