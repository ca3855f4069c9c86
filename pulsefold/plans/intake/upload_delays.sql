WITH ends AS (
    SELECT 'grouped' AS layout, recording_id, uploaded_at, max(t) AS t, max(minute)::DATE AS day
    FROM {{timed_grouped_samples}} JOIN grouped_recordings USING (recording_id) GROUP BY ALL
    UNION ALL
    SELECT 'flat', recording_id, uploaded_at, max(t), max(minute)::DATE
    FROM {{timed_flat_samples}} JOIN flat_recordings USING (recording_id) GROUP BY ALL
)
SELECT layout, day, count(*) AS recordings, count(*) FILTER (delay > 86400) AS late,
    quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.95) AS p95_delay,
    max(delay) AS max_delay
FROM (SELECT *, epoch_us(uploaded_at) / 1e6 - t AS delay FROM ends)
GROUP BY ALL
