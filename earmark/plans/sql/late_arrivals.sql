SELECT CAST(floor((epoch_us(loaded_at) - epoch_us(played_at)) / 86400000000.0) AS BIGINT) AS days_late,
  count(*) AS rows, count(DISTINCT listener_id) AS listeners
FROM parsed_plays WHERE played_at IS NOT NULL
GROUP BY 1
