WITH measures AS (
    SELECT recording_id, minute,
        unnest(['heart_rate', 'steps', 'x', 'y', 'z']) AS measure,
        unnest([if(isfinite(v), v, NULL) FOR v IN [heart_rate, steps, x, y, z]]) AS value
    FROM {{timed_flat_samples}}
)
SELECT recording_id, minute, measure, count(value) AS readings, count(*) - count(value) AS missing,
    min(value) AS lowest, max(value) AS highest, avg(value) AS mean, median(value) AS median,
    stddev_pop(value) AS deviation
FROM measures
GROUP BY ALL
