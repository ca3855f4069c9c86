SELECT path, timestamp, file_id, pwid, heart_rate, step_count
FROM {{grouped_upload_minutes}}
WHERE is_newest AND (path ILIKE '%.h5' OR path ILIKE '%.hdf5')
