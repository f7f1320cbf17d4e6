SELECT * FROM staged_plays
