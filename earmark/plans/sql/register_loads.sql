WITH
records AS (
  SELECT 'play_pages' AS source, fetched_at, len(items) AS n FROM play_pages
  UNION ALL
  SELECT 'feature_pages', fetched_at, len(list_filter(audio_features, lambda f: f IS NOT NULL)) FROM feature_pages
  UNION ALL
  SELECT 'playlist_pages', fetched_at, len(items) FROM playlist_pages
  UNION ALL
  SELECT 'playlist_track_pages', fetched_at, len(list_filter(items, lambda i: i.track.id IS NOT NULL)) FROM playlist_track_pages
)
SELECT
  source,
  CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
  CAST(coalesce(sum(n) FILTER (WHERE fetched_at <= TIMESTAMPTZ '2024-04-01 07:08:00+00'), 0) AS BIGINT) AS first_records,
  CAST(sum(n) AS BIGINT) AS records
FROM records
GROUP BY ALL
