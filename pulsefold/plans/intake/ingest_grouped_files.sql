SELECT file_id, channel, position,
    if(isnan(t), NULL, t) AS t, if(isnan(value), NULL, value) AS value
FROM (
    SELECT file_id, channel, (generate_subscripts(t, 1) - 1)::INT AS position,
        unnest(t) AS t, unnest(if(channel = 'hr', readings, NULL)) AS value
    FROM {{first_channels}}
    JOIN (VALUES ('Accelerometer', 'acc'), ('Heart_rate', 'hr'), ('Step_count', 'step'))
        AS sensors(sensor, channel) USING (sensor)
    WHERE channel != 'hr' OR len(t) = len(readings)
)
