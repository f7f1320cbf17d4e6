SELECT 'month' AS level, listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month,
  count(*) AS plays, sum(duration_ms) / 60000.0 AS minutes, count(DISTINCT track_id) AS unique_tracks
FROM staged_plays GROUP BY listener_id, CAST(date_trunc('month', played_at) AS DATE)
UNION ALL
SELECT 'listener', listener_id, NULL, count(*), sum(duration_ms) / 60000.0, count(DISTINCT track_id)
FROM staged_plays GROUP BY listener_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(duration_ms) / 60000.0, count(DISTINCT track_id)
FROM staged_plays
