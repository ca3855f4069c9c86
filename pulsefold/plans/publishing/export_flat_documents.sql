WITH records AS (
    SELECT recording_id, list({
        timestamp: timestamp,
        heart_rate: heart_rate,
        acceleration: {x: x, y: y, z: z},
        step_count: step_count
    } ORDER BY timestamp) AS data
    FROM {{downsample_flat}} GROUP BY ALL
)
SELECT recording_id, output_file, to_json({
    deviceid: deviceid,
    device: 'Pixel Watch',
    metadata: {version: '1.0', units: {heartRate: 'bpm', stepCount: 'count', acceleration: 'm/s2'}},
    data: coalesce(data, [])
})::VARCHAR AS document
FROM {{flat_run_report}} LEFT JOIN records USING (recording_id)
WHERE status = 'ok'
