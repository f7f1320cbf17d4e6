, days AS (
  SELECT DISTINCT listener_id, CAST(played_at AS DATE) AS d FROM staged_plays WHERE played_at IS NOT NULL
),
runs AS (
  SELECT listener_id, count(*) AS longest_streak, min(d) AS streak_start, max(d) AS streak_end
  FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY d) AS INTEGER) AS island FROM days)
  GROUP BY listener_id, island
)
SELECT r.listener_id, r.longest_streak, r.streak_start, r.streak_end, a.active_days
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY longest_streak DESC, streak_start) AS rk FROM runs) r
JOIN (SELECT listener_id, count(*) AS active_days FROM days GROUP BY listener_id) a USING (listener_id)
WHERE r.rk = 1
