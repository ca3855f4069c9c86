WITH present AS (
    SELECT file_id, min(root) AS root_group,
        bool_or(sensor = 'Heart_rate') AS hr, bool_or(sensor = 'Step_count') AS steps
    FROM {{grouped_entries}} GROUP BY ALL
),
filled AS (
    SELECT file_id,
        bool_or(sensor = 'Accelerometer') AS acc_data,
        bool_or(sensor = 'Heart_rate' AND readings IS NOT NULL) AS hr_data,
        bool_or(sensor = 'Step_count') AS step_data,
        bool_or(sensor = 'Heart_rate' AND len(t) != len(readings)) AS unequal
    FROM {{first_channels}} WHERE t IS NOT NULL GROUP BY ALL
),
files AS (
    SELECT *, if(open_error IS NULL, [a FOR a IN attrs IF a.name = 'pin'][1], NULL) AS pin
    FROM grouped_files
)
SELECT file_id, path,
    CASE WHEN pin IS NULL THEN 'missing' WHEN pin.kind IN ('str', 'bytes', 'float64') THEN pin.kind
         ELSE 'other' END AS id_kind,
    pin.text AS id_text,
    open_error AS decode_error,
    root_group,
    acc_data IS TRUE AS has_acc_data,
    hr IS TRUE AS has_hr,
    hr_data IS TRUE AS has_hr_data,
    steps IS TRUE AS has_steps,
    step_data IS TRUE AS has_step_data,
    unequal IS NOT TRUE AS lengths_match
FROM files LEFT JOIN present USING (file_id) LEFT JOIN filled USING (file_id)
