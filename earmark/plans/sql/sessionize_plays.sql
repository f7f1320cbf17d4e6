SELECT listener_id, played_at_text, track_id, played_at, prev_played_at,
  CAST(is_new_session AS INTEGER) AS is_new_session, CAST(session_id AS BIGINT) AS session_id
FROM sessionized
