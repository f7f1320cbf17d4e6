SELECT DISTINCT track_id FROM staged_plays
WHERE track_id IS NOT NULL AND track_id <> ''
  AND track_id NOT IN (SELECT track_id FROM staged_features WHERE track_id IS NOT NULL)
