-- Flat headers with their device id and status.
WITH out_of_range AS (
    SELECT recording_id FROM flat_samples WHERE NOT isnan(t) AND abs(t) > 9223372036
),
nonfinite AS (
    SELECT recording_id FROM {{timed_flat_samples}} GROUP BY recording_id, m
    HAVING count(*) FILTER (NOT isnan(heart_rate)) = 0 OR bool_or(isinf(heart_rate) OR isinf(steps))
)
SELECT *, coalesce(id_text, 'unknown') AS deviceid, CASE
    WHEN decode_error IS NOT NULL THEN 'unreadable'
    WHEN missing_dataset IS NOT NULL THEN 'missing_dataset'
    WHEN NOT lengths_match THEN 'length_mismatch'
    WHEN recording_id IN (FROM out_of_range) THEN 'bad_timestamp'
    WHEN recording_id IN (FROM nonfinite) THEN 'nonfinite_value'
    ELSE 'ok'
END AS status
FROM flat_recordings
