, artists AS (
  SELECT listener_id, artist_id, artist_name,
    count(*) AS total_plays,
    count(DISTINCT track_id) AS unique_tracks,
    sum(duration_ms) / 60000.0 AS total_minutes,
    avg(danceability) AS avg_danceability,
    avg(energy) AS avg_energy,
    avg(valence) AS avg_valence,
    avg(tempo) AS avg_tempo
  FROM enriched WHERE artist_id IS NOT NULL
  GROUP BY listener_id, artist_id, artist_name
),
ranked_artists AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY listener_id
      ORDER BY total_plays DESC, artist_id NULLS LAST, artist_name NULLS LAST) AS INTEGER) AS rank
  FROM artists
)
SELECT listener_id, rank, artist_id, artist_name,
  avg_danceability AS danceability, avg_energy AS energy, avg_valence AS valence,
  CASE WHEN avg_tempo IS NULL THEN NULL ELSE least(avg_tempo / 200.0, 1.0) END AS tempo_scaled
FROM ranked_artists WHERE rank <= 20
