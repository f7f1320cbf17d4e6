SELECT listener_id, CAST(date_trunc('week', first_play) AS DATE) AS week_start, count(*) AS new_artists
FROM (SELECT listener_id, artist_id, min(played_at) AS first_play FROM staged_plays
      WHERE artist_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
