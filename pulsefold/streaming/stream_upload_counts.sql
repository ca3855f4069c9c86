SELECT date_trunc('hour', timezone('UTC', uploaded_at)) AS hour,
    if(path ILIKE '%.h5' OR path ILIKE '%.hdf5', 'recording', 'other') AS kind,
    count(*) AS files, count(*) FILTER (size_bytes = 0) AS empty_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM uploads)
GROUP BY ALL
