SELECT recording_id, minute, count(*) AS events
FROM {{timed_grouped_samples}}
WHERE channel = 'step'
GROUP BY ALL
