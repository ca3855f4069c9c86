WITH named AS (
    SELECT recording_id, status, pwid, make_timestamp(first_m * 60000000) AS began,
        string_split(output_path, '/')[-1] AS base,
        left(output_path, length(output_path) - length(base))
            || pwid || strftime(began, '_%Y%m%d-%H0000_') || base AS name
    FROM {{grouped_verdicts}}
),
screened AS (
    SELECT * REPLACE (if(
        status = 'ok' AND (pwid LIKE '%/%' OR name LIKE '/%' OR '..' IN string_split(name, '/')),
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
    if(status = 'ok', pwid, NULL) AS pwid,
    if(status = 'ok', strftime(began, '%Y-%m-%dT%H:00:00Z'), NULL) AS first_hour,
    if(status = 'ok', name, NULL) AS output_file
FROM granted
