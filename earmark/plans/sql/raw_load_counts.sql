SELECT 'play_log' AS source, batch_id, count(*) AS rows,
  min(loaded_at) AT TIME ZONE 'UTC' AS first_loaded_at, max(loaded_at) AT TIME ZONE 'UTC' AS last_loaded_at
FROM play_log GROUP BY batch_id
UNION ALL
SELECT 'feature_log', batch_id, count(*), min(loaded_at) AT TIME ZONE 'UTC', max(loaded_at) AT TIME ZONE 'UTC'
FROM feature_log GROUP BY batch_id
