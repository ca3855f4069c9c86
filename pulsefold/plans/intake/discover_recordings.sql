WITH newest AS (
    SELECT path, file_id, size_bytes, count(DISTINCT file_id) OVER (PARTITION BY path) AS versions
    FROM uploads
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT path, 'grouped' AS layout, file_id, size_bytes, versions
FROM newest WHERE path ILIKE '%.h5' OR path ILIKE '%.hdf5'
UNION ALL
SELECT path, 'flat', file_id, size_bytes, versions FROM newest WHERE path LIKE '%.hdf5'
