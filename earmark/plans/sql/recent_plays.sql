SELECT listener_id, CAST(rank AS INTEGER) AS rank, played_at_text, played_at, track_id, track_name,
  artist_id, artist_name, duration_ms
FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id
      ORDER BY played_at DESC, track_id NULLS LAST, played_at_text) AS rank
  FROM staged_plays
  WHERE played_at > make_timestamp(1711238400000000) AND played_at < make_timestamp(1711843200000000))
WHERE rank <= 500
