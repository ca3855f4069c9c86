SELECT recording_id, channel, t, count(*) AS copies,
    count(DISTINCT value) FILTER (isfinite(value)) AS distinct_values,
    avg(DISTINCT value) FILTER (isfinite(value)) AS value
FROM {{timed_grouped_samples}}
WHERE channel IN ('acc', 'hr')
GROUP BY ALL
HAVING copies > 1
