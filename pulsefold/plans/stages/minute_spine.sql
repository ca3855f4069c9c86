WITH spans AS (
    SELECT recording_id, min(minute) AS earliest, max(minute) AS latest, max(m) - min(m) + 1 AS span
    FROM {{timed_grouped_samples}} WHERE channel = 'acc' GROUP BY recording_id
)
SELECT recording_id, unnest(generate_series(earliest, latest, INTERVAL 1 MINUTE)) AS minute,
    1::BIGINT AS minutes, 'ok' AS status
FROM spans WHERE span <= 527040
UNION ALL
SELECT recording_id, earliest, span, 'span_too_long' FROM spans WHERE span > 527040
