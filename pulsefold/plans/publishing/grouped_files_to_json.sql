WITH newest AS (
    SELECT file_id, path AS recording_id, output_path FROM grouped_files
    WHERE path ILIKE '%.h5' OR path ILIKE '%.hdf5'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
),
grouped_recordings AS (FROM newest JOIN {{grouped_file_manifest}} USING (file_id)),
grouped_samples AS (FROM newest JOIN {{ingest_grouped_files}} USING (file_id)),
checked AS (
    SELECT * REPLACE (if(
        chr(0) IN output_file
            OR list_max([strlen(p) FOR p IN string_split(output_file, '/')]) > 255,
        'unwritable', status
    ) AS status)
    FROM {{grouped_run_report}}
),
totals AS (
    SELECT recording_id, 'ok' AS status, count(*) AS records,
        sum(heart_rate)::BIGINT AS heart_rate_sum, sum(step_count)::BIGINT AS step_sum
    FROM {{downsample_grouped}} GROUP BY ALL
)
SELECT recording_id AS path, status,
    if(status = 'ok', pwid, NULL) AS pwid,
    if(status = 'ok', first_hour, NULL) AS first_hour,
    if(status = 'ok', output_file, NULL) AS output_file,
    records, heart_rate_sum, step_sum,
    'Incomplete file ---- ' || CASE status
        WHEN 'missing_acc' THEN 'Missing ACC data from '
        WHEN 'missing_hr_data' THEN 'Found HR group, but HR data is empty in '
        WHEN 'missing_step_data' THEN 'Found step count group, but step count data is empty in '
    END || recording_id AS message
FROM checked LEFT JOIN totals USING (recording_id, status)
