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
session_tracks AS (
  SELECT DISTINCT listener_id, session_id, track_id FROM sessionized WHERE track_id IS NOT NULL
),
playlist_tracks AS (
  SELECT DISTINCT l.listener_id, l.playlist_id, c.track_id
  FROM latest_playlists l JOIN latest_contents c ON l.playlist_id = c.playlist_id
),
playlist_sessions AS (
  SELECT DISTINCT p.listener_id, p.playlist_id, s.session_id
  FROM playlist_tracks p JOIN session_tracks s ON p.listener_id = s.listener_id AND p.track_id = s.track_id
),
shared AS (
  SELECT p.listener_id, p.playlist_id, s.track_id, count(*) AS shared_sessions
  FROM playlist_sessions p JOIN session_tracks s ON p.listener_id = s.listener_id AND p.session_id = s.session_id
  GROUP BY ALL
),
scored AS (
  SELECT h.*, h.shared_sessions / (p.n + t.n - h.shared_sessions) AS score
  FROM shared h
  JOIN (SELECT listener_id, playlist_id, count(*) AS n FROM playlist_sessions GROUP BY ALL) p
    ON h.listener_id = p.listener_id AND h.playlist_id = p.playlist_id
  JOIN (SELECT listener_id, track_id, count(*) AS n FROM session_tracks GROUP BY ALL) t
    ON h.listener_id = t.listener_id AND h.track_id = t.track_id
  WHERE NOT EXISTS (
    SELECT 1 FROM playlist_tracks x
    WHERE x.listener_id = h.listener_id AND x.playlist_id = h.playlist_id AND x.track_id = h.track_id)
)
SELECT listener_id, playlist_id, CAST(rank AS INTEGER) AS rank, track_id, shared_sessions, score
FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id, playlist_id ORDER BY score DESC, track_id) AS rank FROM scored)
WHERE rank <= 10
