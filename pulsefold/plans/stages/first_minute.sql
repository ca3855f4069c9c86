SELECT recording_id, make_timestamp(first_m * 60000000) AS minute,
    strftime(minute, '%Y-%m-%dT%H:00:00Z') AS first_hour,
    strftime(minute, '%Y%m%d-%H0000') AS name_hour
FROM {{grouped_verdicts}}
WHERE status = 'ok'
