SELECT recording_id, status, coalesce(samples, 0) AS samples
FROM {{flat_verdicts}}
LEFT JOIN (SELECT recording_id, count(*) AS samples FROM flat_samples GROUP BY ALL)
    USING (recording_id)
