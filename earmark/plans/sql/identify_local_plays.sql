, titled AS (
  SELECT *, nullif(lower(regexp_replace(track_name, '^\s+|\s+$', '', 'g')), '') AS title FROM staged_plays
),
catalogue AS (
  SELECT DISTINCT title, track_id, duration_ms AS length FROM titled WHERE track_id IS NOT NULL
)
SELECT
  p.listener_id, p.played_at_text, p.track_name, p.duration_ms,
  count(DISTINCT c.track_id) AS candidates,
  arg_min(c.track_id, (abs(p.duration_ms - c.length), c.track_id)) AS matched_track_id,
  min(abs(p.duration_ms - c.length)) AS length_gap_ms
FROM titled p
LEFT JOIN catalogue c ON p.title = c.title AND abs(p.duration_ms - c.length) <= 2000
WHERE p.track_id IS NULL
GROUP BY ALL
