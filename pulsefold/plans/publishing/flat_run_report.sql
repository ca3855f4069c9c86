WITH named AS (
    SELECT recording_id, status, deviceid,
        replace(string_split(recording_id, '/')[-1], '.hdf5', '.json') AS base,
        output_path || if(output_path = '' OR output_path LIKE '%/', '', '/') || base AS name
    FROM {{flat_verdicts}}
),
screened AS (
    SELECT * REPLACE (if(
        status = 'ok' AND (base = '' OR name LIKE '/%' OR '..' IN string_split(name, '/')),
        'unsafe_output_name', status
    ) AS status)
    FROM named
),
granted AS (
    SELECT * REPLACE (if(
        status = 'ok' AND row_number() OVER (PARTITION BY status, name ORDER BY recording_id) > 1,
        'duplicate_output', status
    ) AS status)
    FROM screened
)
SELECT recording_id, if(status = 'ok', 'success', 'error') AS result, status,
    if(status = 'ok', deviceid, NULL) AS deviceid,
    if(status = 'ok', name, NULL) AS output_file,
    if(status = 'ok', 'Processed: ' || recording_id, NULL) AS message
FROM granted
