SELECT recording_id, strftime(minute, '%Y-%m-%dT%H:%M:00Z') AS timestamp, deviceid,
    heart_rate, x, y, z, step_count
FROM {{flat_minutes}}
