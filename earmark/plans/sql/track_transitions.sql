SELECT from_track_id, to_track_id, count(*) AS transitions
FROM (
  SELECT track_id AS from_track_id,
    lead(track_id) OVER (PARTITION BY listener_id, session_id ORDER BY seq) AS to_track_id
  FROM sessionized)
WHERE from_track_id IS NOT NULL AND to_track_id IS NOT NULL
GROUP BY from_track_id, to_track_id
