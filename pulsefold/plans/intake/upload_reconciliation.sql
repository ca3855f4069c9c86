WITH landed AS (
    SELECT recording_id AS path FROM grouped_recordings
    UNION SELECT recording_id FROM flat_recordings
),
waiting AS (SELECT path FROM grouped_files UNION SELECT path FROM flat_files),
paths AS (
    FROM landed UNION FROM waiting
    UNION SELECT path FROM uploads WHERE path ILIKE '%.h5' OR path ILIKE '%.hdf5'
)
SELECT path,
    CASE WHEN path IN (FROM landed) THEN 'landed' WHEN path IN (FROM waiting) THEN 'waiting'
         ELSE 'missing' END AS state,
    count(DISTINCT file_id) AS announced,
    timezone('UTC', max(uploaded_at)) AS last_announced
FROM paths LEFT JOIN uploads USING (path)
GROUP BY path
