WITH high AS (
    SELECT recording_id, minute,
        m - row_number() OVER (PARTITION BY recording_id ORDER BY m) AS run,
        avg(heart_rate) FILTER (isfinite(heart_rate) AND heart_rate > 0) AS mean
    FROM {{timed_flat_samples}}
    GROUP BY recording_id, m, minute
    HAVING mean >= 120 AND count(*) FILTER (isfinite(steps) AND steps > 0) = 0
)
SELECT recording_id, min(minute) AS first_minute, max(minute) AS last_minute,
    count(*) AS minutes, max(mean) AS peak
FROM high
GROUP BY recording_id, run
HAVING count(*) >= 3
