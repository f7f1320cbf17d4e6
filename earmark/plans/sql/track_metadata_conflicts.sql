SELECT track_id, count(*) AS versions,
  list_sort(list(DISTINCT track_name) FILTER (WHERE track_name IS NOT NULL)) AS names
FROM (SELECT DISTINCT track_id, track_name, artist_name, album_name, duration_ms, is_explicit
      FROM staged_plays WHERE track_id IS NOT NULL)
GROUP BY track_id
HAVING count(*) > 1
