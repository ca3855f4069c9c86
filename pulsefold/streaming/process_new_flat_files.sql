WITH flat_recordings AS (
    SELECT file_id AS recording_id, * EXCLUDE (path) FROM {{flat_file_manifest}}
),
flat_samples AS (SELECT * RENAME (file_id AS recording_id) FROM {{ingest_flat_files}}),
newest AS (
    SELECT path, file_id FROM flat_files JOIN {{flat_verdicts}} USING (file_id)
    WHERE status = 'ok' AND path LIKE '%.hdf5'
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT path, timestamp, file_id, deviceid, heart_rate, x, y, z, step_count
FROM {{downsample_flat}} JOIN newest ON recording_id = file_id
