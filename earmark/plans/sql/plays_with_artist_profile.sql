, profiles AS (
  SELECT artist_id, profile_at, popularity, followers FROM (
    SELECT *, row_number() OVER (
        PARTITION BY artist_id, profile_at
        ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST) AS best
    FROM (SELECT *, TRY_CAST(extracted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS profile_at FROM artist_profiles))
  WHERE best = 1 AND profile_at IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY profile_at DESC) AS last FROM profiles)
  WHERE last = 1
)
SELECT
  p.listener_id, p.played_at_text, p.track_id, p.played_at, p.artist_id,
  a.profile_at, a.popularity AS artist_popularity, a.followers AS artist_followers,
  l.followers AS latest_followers
FROM staged_plays p
ASOF LEFT JOIN profiles a ON p.artist_id = a.artist_id AND p.played_at >= a.profile_at
LEFT JOIN latest l ON p.artist_id = l.artist_id
