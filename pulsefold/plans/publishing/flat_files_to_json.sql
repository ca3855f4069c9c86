WITH newest AS (
    SELECT file_id, path AS recording_id, output_path FROM flat_files
    WHERE path LIKE '%.hdf5'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
),
flat_recordings AS (FROM newest JOIN {{flat_file_manifest}} USING (file_id)),
flat_samples AS (FROM newest JOIN {{ingest_flat_files}} USING (file_id)),
totals AS (
    SELECT recording_id, 'ok' AS status, count(*) AS records, min(timestamp) AS first_minute,
        sum(heart_rate)::BIGINT AS heart_rate_sum, sum(step_count)::BIGINT AS step_sum
    FROM {{downsample_flat}} GROUP BY ALL
)
SELECT recording_id AS path, status, deviceid, output_file,
    if(status = 'ok', coalesce(records, 0), NULL) AS records,
    heart_rate_sum, step_sum, first_minute, message
FROM {{flat_run_report}} LEFT JOIN totals USING (recording_id, status)
