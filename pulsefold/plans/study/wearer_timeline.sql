SELECT pwid, minute, recording_id, heart_rate, step_count, count(*) OVER same AS sources
FROM {{grouped_minutes}}
WHERE pwid != 'InvalidPIN'
WINDOW same AS (PARTITION BY pwid, minute)
QUALIFY row_number() OVER (same ORDER BY heart_rate IS NULL, uploaded_at DESC, recording_id) = 1
