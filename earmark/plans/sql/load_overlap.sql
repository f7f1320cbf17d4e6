, keyed AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY listener_id, played_at_text, track_id) AS first_load
  FROM parsed_plays
)
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE loaded_at > first_load) AS repeat_rows,
  count(DISTINCT CASE WHEN loaded_at = first_load THEN struct_pack(listener_id, played_at_text, track_id) END) AS new_plays
FROM keyed GROUP BY batch_id
