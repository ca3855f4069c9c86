SELECT parts[-4] AS watch, timezone('UTC', uploaded_at) AS last_upload, file_id,
    string_split(parts[-2], ':')[-1] AS folder_id,
    max(last_upload) OVER () - INTERVAL 48 HOUR > last_upload AS silent
FROM (SELECT *, string_split(path, '/') AS parts FROM uploads)
WHERE len(parts) >= 5 AND (path ILIKE '%.h5' OR path ILIKE '%.hdf5')
QUALIFY row_number() OVER (PARTITION BY watch ORDER BY uploaded_at DESC, file_id DESC) = 1
