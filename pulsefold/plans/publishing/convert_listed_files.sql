WITH newest AS (
    FROM (
        SELECT path, file_id, uploaded_at, open_error, 'grouped' AS stored_as FROM grouped_files
        UNION ALL
        SELECT path, file_id, uploaded_at, open_error, 'flat' FROM flat_files
    )
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC, stored_as
    ) = 1
),
requests AS (
    SELECT path, layout, newest.* EXCLUDE (path),
        if(layout = 'grouped', 'grouped/' || file_name, 'flat/' || folder_id) AS asked
    FROM {{discover_recordings}}
    JOIN {{parse_upload_paths}} USING (path)
    LEFT JOIN newest USING (path)
),
listed_grouped AS (
    SELECT files.* REPLACE (asked AS output_path)
    FROM grouped_files AS files JOIN requests USING (file_id)
    WHERE layout = 'grouped' AND stored_as = layout
),
listed_flat AS (
    SELECT files.* REPLACE (asked AS output_path)
    FROM flat_files AS files JOIN requests USING (file_id)
    WHERE layout = 'flat' AND stored_as = layout
),
converted AS (
    SELECT path, 'grouped' AS layout, status, pwid AS device_id, output_file, records
    FROM (WITH grouped_files AS (FROM listed_grouped) FROM {{grouped_files_to_json}})
    UNION ALL
    SELECT path, 'flat', status, deviceid, output_file, records
    FROM (WITH flat_files AS (FROM listed_flat) FROM {{flat_files_to_json}})
),
answered AS (
    SELECT * REPLACE (CASE
        WHEN file_id IS NULL THEN 'not_found'
        WHEN open_error IS NOT NULL THEN 'unreadable'
        WHEN layout != stored_as THEN if(layout = 'grouped', 'missing_acc', 'missing_dataset')
        WHEN chr(0) IN output_file THEN 'unwritable'
        WHEN list_max([strlen(p) FOR p IN string_split(output_file, '/')]) > 255 THEN 'unwritable'
        ELSE status
    END AS status)
    FROM requests LEFT JOIN converted USING (path, layout)
)
SELECT path, layout, file_id, status,
    if(status = 'ok', device_id, NULL) AS device_id,
    if(status = 'ok', output_file, NULL) AS output_file,
    if(status = 'ok', records, NULL) AS records
FROM answered
