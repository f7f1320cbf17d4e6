WITH items AS (
  SELECT page_id, listener_id, fetched_at, unnest(items) AS p, generate_subscripts(items, 1) AS i
  FROM playlist_pages
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS item_index, listener_id,
  fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  p.id AS playlist_id, p.name AS name, coalesce(p.description, '') AS description,
  p.owner.id AS owner_id, coalesce(p.owner.display_name, '') AS owner_name,
  coalesce(p.public, false) AS public, coalesce(p.collaborative, false) AS collaborative,
  p.tracks.total AS total_tracks, p.snapshot_id AS snapshot_id
FROM items
