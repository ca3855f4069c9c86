SELECT recording_id, channel, lag(t) OVER series AS from_t, t AS to_t,
    m - lag(m) OVER series - 1 AS empty_minutes
FROM {{timed_grouped_samples}}
WHERE channel IN ('acc', 'hr')
WINDOW series AS (PARTITION BY recording_id, channel ORDER BY t)
QUALIFY to_t - from_t > 60
