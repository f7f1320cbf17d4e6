, totals AS (
  SELECT listener_id, count(*) AS total_plays,
    count(DISTINCT track_id) AS unique_tracks,
    count(DISTINCT artist_id) AS unique_artists,
    sum(duration_ms) / 3600000.0 AS total_hours
  FROM enriched GROUP BY listener_id
),
sessions AS (
  SELECT listener_id, count(DISTINCT session_id) AS sessions FROM sessionized GROUP BY listener_id
)
SELECT t.listener_id, t.total_plays, t.unique_tracks, t.unique_artists, t.total_hours, s.sessions
FROM totals t JOIN sessions s USING (listener_id)
