WITH split AS (
    SELECT DISTINCT path, string_split(
        regexp_replace(path, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'), '/'
    ) AS parts
    FROM uploads
),
stems AS (
    SELECT *, len(parts) >= 5 AS is_deep,
        if(ltrim(parts[-1], '.') LIKE '%.%', regexp_replace(parts[-1], '\.[^.]*$', ''), parts[-1])
            AS stem
    FROM split
)
SELECT path,
    if(is_deep, parts[-4], NULL) AS watch,
    if(is_deep, string_split(parts[-2], ':')[-1], 'InvalidPINfolder') AS folder_id,
    if(is_deep, concat_ws('-', parts[-5], parts[-4], replace(parts[-2], ':', '-')),
        '20240102_030405')
        || '_' || stem || '.json' AS file_name
FROM stems
