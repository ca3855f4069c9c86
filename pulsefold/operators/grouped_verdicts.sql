-- Grouped headers with their status, and their accelerometer's first and last minute.
WITH timed AS {{timed_grouped_samples}},
spans AS (
    SELECT recording_id, min(m) AS first_m, max(m) AS last_m
    FROM timed WHERE channel = 'acc' GROUP BY ALL
),
out_of_range AS (
    SELECT recording_id FROM grouped_samples WHERE NOT isnan(t) AND abs(t) > 9223372036
),
infinite AS (
    SELECT recording_id FROM timed JOIN spans USING (recording_id)
    WHERE channel = 'hr' AND isinf(value) AND m BETWEEN first_m AND last_m
)
SELECT *, CASE
    WHEN decode_error IS NOT NULL THEN 'unreadable'
    WHEN root_group IS NULL THEN 'no_root_group'
    WHEN NOT has_acc_data THEN 'missing_acc'
    WHEN has_hr AND NOT has_hr_data THEN 'missing_hr_data'
    WHEN has_steps AND NOT has_step_data THEN 'missing_step_data'
    WHEN NOT lengths_match THEN 'length_mismatch'
    WHEN recording_id IN (FROM out_of_range) THEN 'bad_timestamp'
    WHEN first_m IS NULL THEN 'empty_acc'
    WHEN recording_id IN (FROM infinite) THEN 'nonfinite_value'
    WHEN last_m - first_m + 1 > 527040 THEN 'span_too_long'
    ELSE 'ok'
END AS status
FROM {{grouped_identities}} LEFT JOIN spans USING (recording_id)
