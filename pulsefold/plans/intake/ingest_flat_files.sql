SELECT file_id, position, if(isnan(t), NULL, t) AS t,
    if(isnan(heart_rate), NULL, heart_rate) AS heart_rate, if(isnan(steps), NULL, steps) AS steps,
    if(isnan(x), NULL, x) AS x, if(isnan(y), NULL, y) AS y, if(isnan(z), NULL, z) AS z
FROM (
    SELECT file_id, (generate_subscripts(timestamps, 1) - 1)::INT AS position,
        unnest(timestamps) AS t, unnest(hr) AS heart_rate, unnest(steps) AS steps,
        unnest(x) AS x, unnest(y) AS y, unnest(z) AS z
    FROM flat_files JOIN {{flat_file_manifest}} USING (file_id)
    WHERE decode_error IS NULL AND missing_dataset IS NULL AND lengths_match
)
