, distinct_plays AS (
  SELECT listener_id, played_at, track_id, max(duration_ms) AS duration_ms
  FROM staged_plays WHERE played_at IS NOT NULL GROUP BY ALL
),
moments AS (
  SELECT listener_id, played_at, lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS next_at
  FROM (SELECT DISTINCT listener_id, played_at FROM distinct_plays)
)
SELECT
  track_id,
  count(*) AS plays,
  count(*) FILTER (WHERE epoch_us(next_at) < epoch_us(played_at) + duration_ms * 1000) AS skips,
  skips / plays AS skip_rate
FROM distinct_plays JOIN moments USING (listener_id, played_at)
WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL AND next_at IS NOT NULL
GROUP BY track_id
