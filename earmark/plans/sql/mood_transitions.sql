, pairs AS (
  SELECT listener_id, mood AS from_mood,
    lead(mood) OVER (PARTITION BY listener_id, session_id ORDER BY seq) AS to_mood
  FROM sessionized
),
counts AS (
  SELECT listener_id, from_mood, to_mood, count(*) AS transitions
  FROM pairs WHERE to_mood IS NOT NULL
  GROUP BY listener_id, from_mood, to_mood
)
SELECT listener_id, from_mood, to_mood, transitions,
  transitions / sum(transitions) OVER (PARTITION BY listener_id, from_mood) AS share
FROM counts
