, loads AS (
  SELECT DISTINCT * FROM parsed_features WHERE track_id IS NOT NULL
),
lagged AS (
  SELECT *,
    lag(loaded_at) OVER w AS prev_loaded_at,
    lag(danceability) OVER w AS p_danceability, lag(energy) OVER w AS p_energy,
    lag(valence) OVER w AS p_valence, lag(tempo) OVER w AS p_tempo
  FROM loads
  WINDOW w AS (PARTITION BY track_id ORDER BY loaded_at, batch_id, raw_data)
)
SELECT track_id, loaded_at, 'danceability' AS feature, prev_loaded_at, p_danceability AS old_value, danceability AS new_value
FROM lagged WHERE prev_loaded_at IS NOT NULL AND danceability IS DISTINCT FROM p_danceability
UNION ALL SELECT track_id, loaded_at, 'energy', prev_loaded_at, p_energy, energy
FROM lagged WHERE prev_loaded_at IS NOT NULL AND energy IS DISTINCT FROM p_energy
UNION ALL SELECT track_id, loaded_at, 'valence', prev_loaded_at, p_valence, valence
FROM lagged WHERE prev_loaded_at IS NOT NULL AND valence IS DISTINCT FROM p_valence
UNION ALL SELECT track_id, loaded_at, 'tempo', prev_loaded_at, p_tempo, tempo
FROM lagged WHERE prev_loaded_at IS NOT NULL AND tempo IS DISTINCT FROM p_tempo
