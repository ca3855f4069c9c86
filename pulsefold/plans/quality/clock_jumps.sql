WITH samples AS (
    SELECT file_id, channel, position, t FROM {{ingest_grouped_files}} WHERE channel != 'step'
    UNION ALL
    SELECT file_id, 'flat', position, t FROM {{ingest_flat_files}}
)
SELECT file_id, channel, position,
    lag(t) OVER (PARTITION BY file_id, channel ORDER BY position) AS previous_t, t,
    CASE WHEN t < previous_t THEN 'backward' WHEN t - previous_t > 3600 THEN 'forward' END AS kind
FROM samples
WHERE isfinite(t)
QUALIFY kind IS NOT NULL
