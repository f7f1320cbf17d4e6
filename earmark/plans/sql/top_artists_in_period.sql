, period AS (
  SELECT * FROM staged_plays
  WHERE artist_id IS NOT NULL
    AND played_at >= TIMESTAMP '2024-03-04 00:00:00' AND played_at < TIMESTAMP '2024-04-01 00:00:00'
),
counts AS (
  SELECT listener_id, artist_id, count(*) AS plays FROM period GROUP BY ALL
),
names AS (
  SELECT listener_id, artist_id, artist_name, row_number() OVER (
      PARTITION BY listener_id, artist_id ORDER BY count(*) DESC, artist_name) AS rk
  FROM period WHERE artist_name IS NOT NULL GROUP BY listener_id, artist_id, artist_name
)
SELECT c.listener_id, CAST(c.rank AS INTEGER) AS rank, c.artist_id, n.artist_name, c.plays
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_id) AS rank FROM counts) c
LEFT JOIN names n ON n.listener_id = c.listener_id AND n.artist_id = c.artist_id AND n.rk = 1
WHERE c.rank <= 10
