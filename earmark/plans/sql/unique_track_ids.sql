SELECT DISTINCT track_id FROM parsed_plays WHERE track_id IS NOT NULL AND track_id <> ''
