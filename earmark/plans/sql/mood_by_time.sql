, cells AS (
  SELECT listener_id, play_day_of_week, play_hour, count(*) AS plays,
    avg(energy) AS avg_energy, avg(valence) AS avg_valence
  FROM enriched GROUP BY ALL
),
moods AS (
  SELECT listener_id, play_day_of_week, play_hour, mood, row_number() OVER (
      PARTITION BY listener_id, play_day_of_week, play_hour ORDER BY count(*) DESC, mood) AS rk
  FROM enriched GROUP BY listener_id, play_day_of_week, play_hour, mood
)
SELECT c.*, m.mood AS dominant_mood FROM cells c
JOIN moods m USING (listener_id, play_day_of_week, play_hour)
WHERE m.rk = 1
