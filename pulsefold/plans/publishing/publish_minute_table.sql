SELECT 'flat' AS layout, recording_id, minute, minute::DATE AS day, deviceid AS device_id,
    heart_rate, step_count, x, y, z
FROM {{flat_minutes}}
UNION ALL
SELECT 'grouped', recording_id, minute, minute::DATE, pwid, heart_rate, step_count, NULL, NULL, NULL
FROM {{grouped_minutes}}
