WITH published AS (
    SELECT 'grouped' AS layout, recording_id, 'mg' AS acceleration_unit
    FROM {{grouped_run_report}} WHERE status = 'ok'
    UNION ALL
    SELECT 'flat', recording_id, 'm/s2' FROM {{flat_run_report}} WHERE status = 'ok'
)
SELECT layout, device_id, acceleration_unit,
    (row_number() OVER (PARTITION BY layout, recording_id ORDER BY minute) - 1)::INT AS position,
    minute, heart_rate, step_count, x, y, z
FROM {{publish_minute_table}} JOIN published USING (layout, recording_id)
