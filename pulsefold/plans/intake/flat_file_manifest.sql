WITH opened AS (
    SELECT file_id,
        [a FOR a IN attrs IF a.name = 'deviceid'][1] AS device,
        CASE WHEN timestamps IS NULL THEN 'timestamps' WHEN hr IS NULL THEN 'HR'
             WHEN steps IS NULL THEN 'Steps' WHEN x IS NULL THEN 'X' WHEN y IS NULL THEN 'Y'
             WHEN z IS NULL THEN 'Z' END AS missing_dataset,
        list_unique([len(timestamps), len(hr), len(steps), len(x), len(y), len(z)]) AS lengths,
        len(timestamps) AS samples
    FROM flat_files WHERE open_error IS NULL
)
SELECT file_id, path,
    CASE WHEN device IS NULL THEN 'missing'
         WHEN device.kind IN ('str', 'bytes', 'float64') THEN device.kind
         ELSE 'other' END AS id_kind,
    device.text AS id_text,
    open_error AS decode_error,
    missing_dataset,
    coalesce(lengths, 0) <= 1 AS lengths_match,
    samples
FROM flat_files LEFT JOIN opened USING (file_id)
