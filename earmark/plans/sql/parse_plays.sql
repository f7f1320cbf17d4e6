SELECT * EXCLUDE (raw_data) FROM parsed_plays
