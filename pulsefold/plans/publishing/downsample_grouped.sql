SELECT recording_id, strftime(minute, '%Y-%m-%dT%H:%M:00Z') AS timestamp, pwid,
    heart_rate, step_count
FROM {{grouped_minutes}}
