, latest_profiles AS (
  SELECT artist_id, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id
        ORDER BY TRY_CAST(extracted_at AS TIMESTAMPTZ) DESC NULLS LAST, name DESC NULLS LAST) AS rk
    FROM artist_profiles)
  WHERE rk = 1
),
artist_genres AS (
  SELECT artist_id, list_distinct(list_filter(
      list_transform(coalesce(genres, []), lambda g: lower(regexp_replace(g, '^\s+|\s+$', '', 'g'))),
      lambda g: g IS NOT NULL AND g <> '')) AS genres
  FROM latest_profiles
),
tagged AS (
  SELECT e.listener_id, CAST(date_trunc('month', e.played_at) AS DATE) AS month, g.genres
  FROM enriched e JOIN artist_genres g ON g.artist_id = e.artist_id
  WHERE len(g.genres) > 0
),
per_genre AS (
  SELECT listener_id, month, genre, count(*) AS plays
  FROM (SELECT listener_id, month, unnest(genres) AS genre FROM tagged)
  GROUP BY ALL
),
per_month AS (SELECT listener_id, month, count(*) AS total FROM tagged GROUP BY ALL)
SELECT g.listener_id, g.month, g.genre, g.plays, g.plays / m.total AS share
FROM per_genre g JOIN per_month m USING (listener_id, month)
