SELECT recording_id, minute, minutes, status,
    if(has_hr, try_cast(round_even(heart_rate, 0) AS BIGINT), NULL) AS heart_rate,
    if(has_steps, coalesce(step_count, 0), NULL) AS step_count
FROM {{minute_spine}}
JOIN grouped_recordings USING (recording_id)
LEFT JOIN {{combine_channels}} USING (recording_id, minute)
