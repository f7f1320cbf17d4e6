WITH items AS (
  SELECT page_id, listener_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) AS i
  FROM play_pages
)
SELECT page_id, CAST(i - 1 AS INTEGER) AS item_index, listener_id,
  it.played_at AS played_at,
  it.track.id AS track_id, it.track.name AS track_name, it.track.uri AS track_uri,
  it.track.duration_ms AS duration_ms,
  coalesce(it.track.explicit, false) AS explicit,
  coalesce(it.track.popularity, 0) AS popularity,
  it.track.album.id AS album_id, it.track.album.name AS album_name,
  it.track.album.release_date AS album_release_date,
  it.track.artists[1].id AS artist_id, it.track.artists[1].name AS artist_name,
  coalesce(list_transform(it.track.artists, lambda a: a.id), []) AS artist_ids,
  coalesce(list_transform(it.track.artists, lambda a: a.name), []) AS artist_names,
  it.track.preview_url AS preview_url,
  strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS extracted_at
FROM items
