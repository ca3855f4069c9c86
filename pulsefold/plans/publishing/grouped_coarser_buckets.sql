SELECT recording_id, width_seconds,
    time_bucket(to_seconds(width_seconds), minute, TIMESTAMP '1970-01-01') AS bucket,
    count(*) AS minutes,
    coalesce(sum(hr_samples) FILTER (has_hr), 0)::BIGINT AS hr_samples,
    round_even(sum(hr_sum) FILTER (has_hr) / sum(hr_samples), 0)::BIGINT AS heart_rate,
    sum(step_count)::BIGINT AS step_count
FROM (SELECT *, unnest([300, 3600, 86400]) AS width_seconds FROM {{grouped_minutes}})
GROUP BY 1, 2, 3
