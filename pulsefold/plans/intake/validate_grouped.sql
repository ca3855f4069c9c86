SELECT recording_id, status, coalesce(samples, 0) AS samples
FROM {{grouped_verdicts}}
LEFT JOIN (SELECT recording_id, count(*) AS samples FROM grouped_samples GROUP BY ALL)
    USING (recording_id)
