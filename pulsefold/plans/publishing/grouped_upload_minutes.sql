-- The minutes of every accepted grouped upload, each upload taken as a recording of its own.
WITH grouped_recordings AS (SELECT file_id AS recording_id, * FROM {{grouped_file_manifest}}),
grouped_samples AS (SELECT file_id AS recording_id, channel, t, value FROM {{ingest_grouped_files}})
SELECT path, timestamp, file_id, pwid, heart_rate, step_count,
    dense_rank() OVER (PARTITION BY path ORDER BY uploaded_at, file_id) = 1 AS is_oldest,
    dense_rank() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1 AS is_newest
FROM {{downsample_grouped}} JOIN grouped_files ON recording_id = file_id
