SELECT listener_id, play_hour, count(*) AS plays,
  count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM enriched
WHERE play_hour IS NOT NULL
GROUP BY listener_id, play_hour
