WITH unused AS (SELECT 1)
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
)
SELECT * FROM latest_playlists
