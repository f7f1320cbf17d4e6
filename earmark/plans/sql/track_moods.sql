SELECT track_id, valence, energy,
  CASE
    WHEN valence >= 0.6 AND energy >= 0.6 THEN 'happy'
    WHEN valence >= 0.6 AND energy < 0.6 THEN 'peaceful'
    WHEN valence < 0.4 AND energy >= 0.6 THEN 'angry'
    WHEN valence < 0.4 AND energy < 0.4 THEN 'sad'
    ELSE 'neutral'
  END AS mood
FROM staged_features
WHERE track_id IS NOT NULL
