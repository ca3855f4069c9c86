SELECT recording_id, channel, CASE
    WHEN status IS NULL THEN 'orphan'
    WHEN status != 'ok' THEN 'rejected'
    WHEN channel NOT IN ('acc', 'hr', 'step') THEN 'unused_channel'
    WHEN channel = 'hr' AND NOT has_hr OR channel = 'step' AND NOT has_steps THEN 'unused_channel'
    WHEN t IS NULL OR isnan(t) THEN 'no_time'
    WHEN t < first_m * 60 THEN 'before_span'
    WHEN t >= last_m * 60 + 60 THEN 'after_span'
    WHEN channel = 'hr' AND (value IS NULL OR isnan(value)) THEN 'no_value'
    ELSE 'used'
END AS fate, count(*) AS samples
FROM grouped_samples LEFT JOIN {{grouped_verdicts}} USING (recording_id)
GROUP BY ALL
