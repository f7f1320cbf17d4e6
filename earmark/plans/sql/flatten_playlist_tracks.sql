WITH raw_entries AS (
  SELECT page_id, playlist_id, page_offset, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS i
  FROM playlist_track_pages
),
entries AS (
  SELECT page_id, playlist_id, page_offset + i - 1 AS position,
    fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    it.track.id AS track_id, it.track.name AS track_name,
    it.track.artists[1].id AS artist_id, it.track.artists[1].name AS artist_name,
    it.track.album.name AS album_name, it.track.duration_ms AS duration_ms,
    it.added_at AS added_at, it.added_by.id AS added_by
  FROM raw_entries
  WHERE it.track IS NOT NULL AND it.track.id IS NOT NULL
),
latest_contents AS (
  SELECT e.* FROM entries e
  JOIN (SELECT playlist_id, max(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS d FROM playlist_track_pages GROUP BY playlist_id) m
    ON m.playlist_id = e.playlist_id AND CAST(e.fetched_at AS DATE) = m.d
)
SELECT * FROM entries
