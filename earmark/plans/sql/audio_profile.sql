SELECT listener_id, avg(energy) AS energy, avg(danceability) AS danceability, avg(valence) AS valence,
  avg(acousticness) AS acousticness, avg(speechiness) AS speechiness, avg(instrumentalness) AS instrumentalness
FROM enriched GROUP BY listener_id
