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
  SELECT e.listener_id, g.genres
  FROM enriched e JOIN artist_genres g ON g.artist_id = e.artist_id
  WHERE len(g.genres) > 0
),
per_genre AS (
  SELECT listener_id, genre, count(*) AS plays
  FROM (SELECT listener_id, unnest(genres) AS genre FROM tagged)
  GROUP BY ALL
),
totals AS (SELECT listener_id, count(*) AS total FROM tagged GROUP BY listener_id)
SELECT g.listener_id,
  CAST(row_number() OVER (PARTITION BY g.listener_id ORDER BY g.plays DESC, g.genre) AS INTEGER) AS rank,
  g.genre, g.plays, g.plays / t.total AS share
FROM per_genre g JOIN totals t USING (listener_id)
