WITH uploads AS (SELECT recording_id AS path FROM grouped_recordings),
pins AS (SELECT recording_id, pwid, trim(id_text, ' ') AS pin FROM {{grouped_identities}})
SELECT recording_id, pwid, folder_id,
    CASE WHEN pin LIKE 'b''%''' THEN left(right(pin, -2), -1) WHEN pin LIKE '%.0' THEN left(pin, -2)
         ELSE pin END AS plain_pin,
    CASE WHEN folder_id = 'InvalidPINfolder' THEN 'no_folder'
         WHEN coalesce(plain_pin, '') = '' THEN 'no_pin'
         WHEN pwid = folder_id THEN 'match'
         WHEN plain_pin = folder_id THEN 'recoverable'
         ELSE 'conflict' END AS verdict
FROM pins JOIN {{parse_upload_paths}} ON path = recording_id
