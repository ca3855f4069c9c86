WITH samples AS (FROM {{timed_grouped_samples}} WHERE channel IN ('acc', 'hr', 'step')),
spans AS (
    SELECT recording_id, min(m) AS first_m, max(m) AS last_m
    FROM samples WHERE channel = 'acc' GROUP BY ALL
)
SELECT recording_id, minute,
    count(*) FILTER (channel = 'acc') AS acc_samples,
    count(*) FILTER (channel = 'hr' AND isfinite(value)) AS hr_samples,
    avg(value) FILTER (channel = 'hr' AND isfinite(value)) AS heart_rate,
    count(*) FILTER (channel = 'step') AS step_count,
    (m BETWEEN first_m AND last_m) IS TRUE AS in_span
FROM samples LEFT JOIN spans USING (recording_id)
GROUP BY ALL
