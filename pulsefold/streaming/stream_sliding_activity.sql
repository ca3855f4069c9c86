WITH kept AS (
    SELECT recording_id, m, value FROM {{timed_pulses}}
    UNION ALL
    SELECT recording_id, m, NULL FROM {{timed_grouped_samples}} WHERE channel = 'step'
)
SELECT recording_id, make_timestamp(first_m * 60000000) AS window_start,
    count(*) - count(value) AS steps, count(value) AS readings,
    avg(value) AS mean_heart_rate, max(value) AS max_heart_rate
FROM (SELECT *, m - unnest(range(5)) AS first_m FROM kept)
GROUP BY ALL
