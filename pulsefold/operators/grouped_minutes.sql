-- Every minute of each accepted grouped recording's span, with the samples behind it.
WITH spine AS (
    SELECT *, unnest(generate_series(first_m, last_m)) AS m
    FROM {{grouped_verdicts}} WHERE status = 'ok'
),
measured AS (
    SELECT recording_id, m,
        count(*) FILTER (channel = 'acc') AS acc_samples,
        count(*) FILTER (channel = 'step') AS steps,
        count(value) FILTER (channel = 'hr' AND NOT isnan(value)) AS hr_samples,
        sum(value) FILTER (channel = 'hr' AND NOT isnan(value)) AS hr_sum
    FROM {{timed_grouped_samples}} GROUP BY ALL
)
SELECT *,
    make_timestamp(m * 60000000) AS minute,
    if(has_hr, round_even(hr_sum / hr_samples, 0)::BIGINT, NULL) AS heart_rate,
    if(has_steps, coalesce(steps, 0), NULL) AS step_count
FROM spine LEFT JOIN measured USING (recording_id, m)
