SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, count(DISTINCT artist_name) AS n_names,
  arg_max(artist_name, struct_pack(played_at, artist_name)) AS latest_name
FROM staged_plays
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id
HAVING count(DISTINCT artist_name) >= 2
