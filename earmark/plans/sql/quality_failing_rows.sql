SELECT 'staged_plays' AS model, 'track_id' AS column_name, 'not_null' AS test, listener_id, played_at_text, track_id, CAST(NULL AS DOUBLE) AS value
FROM staged_plays WHERE track_id IS NULL
UNION ALL SELECT 'staged_plays', 'played_at', 'not_null', listener_id, played_at_text, track_id, NULL FROM staged_plays WHERE played_at IS NULL
UNION ALL SELECT 'staged_features', 'track_id', 'not_null', NULL, NULL, track_id, NULL FROM staged_features WHERE track_id IS NULL
UNION ALL SELECT 'staged_features', 'track_id', 'unique', NULL, NULL, track_id, NULL FROM staged_features
  WHERE track_id IN (SELECT track_id FROM staged_features WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1)
UNION ALL SELECT 'staged_features', 'danceability', 'accepted_range', NULL, NULL, track_id, danceability FROM staged_features WHERE danceability < 0 OR danceability > 1
UNION ALL SELECT 'staged_features', 'energy', 'accepted_range', NULL, NULL, track_id, energy FROM staged_features WHERE energy < 0 OR energy > 1
UNION ALL SELECT 'staged_features', 'valence', 'accepted_range', NULL, NULL, track_id, valence FROM staged_features WHERE valence < 0 OR valence > 1
