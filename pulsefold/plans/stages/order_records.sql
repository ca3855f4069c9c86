SELECT recording_id,
    (row_number() OVER (PARTITION BY recording_id ORDER BY timestamp) - 1)::INT AS position,
    to_json({
        timestamp: timestamp,
        heart_rate: heart_rate,
        acceleration: {x: x, y: y, z: z},
        step_count: step_count
    })::VARCHAR AS record
FROM {{downsample_flat}}
