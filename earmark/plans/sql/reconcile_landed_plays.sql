, landed AS (
  SELECT DISTINCT listener_id, TRY_CAST(i.played_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS played_at, i.track.id AS track_id
  FROM (SELECT listener_id, unnest(items) AS i FROM play_pages)
  WHERE TRY_CAST(i.played_at AS TIMESTAMPTZ) IS NOT NULL
),
logged AS (
  SELECT DISTINCT p.listener_id, p.played_at, p.track_id
  FROM parsed_plays p
  JOIN (SELECT listener_id, min(played_at) AS a, max(played_at) AS b FROM landed GROUP BY 1) s
    ON p.listener_id = s.listener_id AND p.played_at BETWEEN s.a AND s.b
)
SELECT *, 'log' AS missing_from FROM (SELECT * FROM landed EXCEPT SELECT * FROM logged)
UNION ALL
SELECT *, 'pages' FROM (SELECT * FROM logged EXCEPT SELECT * FROM landed)
