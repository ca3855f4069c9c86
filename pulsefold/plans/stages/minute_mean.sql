SELECT recording_id, minute, avg(value) FILTER (NOT isnan(value)) AS mean
FROM {{timed_grouped_samples}}
WHERE channel = 'hr'
GROUP BY ALL
