SELECT DISTINCT artist_id FROM (
  SELECT unnest(CAST(json_extract(raw_data, '$.artist_ids') AS VARCHAR[])) AS artist_id FROM play_log)
WHERE artist_id IS NOT NULL
