SELECT listener_id, mood, count(*) AS plays,
  count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM enriched GROUP BY listener_id, mood
