WITH samples AS (
    SELECT recording_id, channel, t FROM {{timed_grouped_samples}} WHERE channel IN ('acc', 'hr')
    UNION ALL
    SELECT recording_id, 'flat', t FROM {{timed_flat_samples}}
),
times AS (
    SELECT recording_id, channel, t, count(*) AS copies,
        t - lag(t) OVER (PARTITION BY recording_id, channel ORDER BY t) AS step
    FROM samples GROUP BY recording_id, channel, t
)
SELECT recording_id, channel, sum(copies)::BIGINT AS samples, count(*) AS times,
    quantile_cont(step, 0.5) AS median_interval, quantile_cont(step, 0.95) AS p95_interval,
    max(step) AS max_interval, nullif(count(*) - 1, 0) / (max(t) - min(t)) AS rate_hz
FROM times
GROUP BY ALL
