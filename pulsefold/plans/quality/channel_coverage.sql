WITH minutes AS (
    SELECT *, count(heart_rate) OVER (PARTITION BY recording_id ORDER BY m) AS measured_so_far
    FROM {{grouped_minutes}}
),
gaps AS (
    SELECT *,
        count(*) FILTER (heart_rate IS NULL) OVER (PARTITION BY recording_id, measured_so_far) gap
    FROM minutes
)
SELECT recording_id, min(minute) AS first_minute, max(minute) AS last_minute,
    count(*) AS span_minutes,
    count(*) FILTER (acc_samples > 0) AS acc_minutes,
    count(heart_rate) AS hr_minutes,
    if(has_steps, count(*) FILTER (step_count > 0), NULL) AS step_minutes,
    hr_minutes / span_minutes AS hr_share,
    max(gap) AS longest_hr_gap
FROM gaps
GROUP BY recording_id, has_steps
