, raw_entries AS (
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
, playlist_items AS (
  SELECT page_id, listener_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    unnest(items) AS p, generate_subscripts(items, 1) AS i
  FROM playlist_pages
),
latest_playlists AS (
  SELECT listener_id, playlist_id, fetched_at, name, description, owner_id, owner_name, public,
    collaborative, total_tracks, snapshot_id
  FROM (
    SELECT listener_id, p.id AS playlist_id, fetched_at, p.name AS name,
      coalesce(p.description, '') AS description, p.owner.id AS owner_id,
      coalesce(p.owner.display_name, '') AS owner_name, coalesce(p.public, false) AS public,
      coalesce(p.collaborative, false) AS collaborative, p.tracks.total AS total_tracks,
      p.snapshot_id AS snapshot_id,
      row_number() OVER (PARTITION BY listener_id, p.id ORDER BY fetched_at DESC, page_id DESC, i DESC) AS rk
    FROM playlist_items)
  WHERE rk = 1
),
per_playlist AS (
  SELECT playlist_id, count(*) AS entries, count(DISTINCT track_id) AS distinct_tracks
  FROM latest_contents GROUP BY playlist_id
),
matched AS (
  SELECT o.listener_id, o.playlist_id, count(*) AS played_tracks, sum(pl.n) AS plays
  FROM latest_playlists o
  JOIN (SELECT DISTINCT playlist_id, track_id FROM latest_contents) t ON t.playlist_id = o.playlist_id
  JOIN (SELECT listener_id, track_id, count(*) AS n FROM staged_plays WHERE track_id IS NOT NULL GROUP BY ALL) pl
    ON pl.listener_id = o.listener_id AND pl.track_id = t.track_id
  GROUP BY o.listener_id, o.playlist_id
)
SELECT o.listener_id, o.playlist_id,
  coalesce(pp.entries, 0) AS entries, coalesce(pp.distinct_tracks, 0) AS distinct_tracks,
  coalesce(m.played_tracks, 0) AS played_tracks, CAST(coalesce(m.plays, 0) AS BIGINT) AS plays
FROM latest_playlists o
LEFT JOIN per_playlist pp ON pp.playlist_id = o.playlist_id
LEFT JOIN matched m ON m.listener_id = o.listener_id AND m.playlist_id = o.playlist_id
