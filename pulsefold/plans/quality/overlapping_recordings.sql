WITH minutes AS (FROM {{grouped_minutes}} WHERE pwid != 'InvalidPIN')
SELECT a.recording_id AS recording_a, b.recording_id AS recording_b, pwid,
    min(minute) AS first_minute,
    count(*) AS shared_minutes,
    count(*) FILTER (a.heart_rate != b.heart_rate) AS hr_conflicts,
    sum(if(a.has_steps AND b.has_steps, least(a.step_count, b.step_count), 0))::BIGINT
        AS double_steps
FROM minutes a JOIN minutes b USING (pwid, minute)
WHERE a.recording_id < b.recording_id
GROUP BY ALL
