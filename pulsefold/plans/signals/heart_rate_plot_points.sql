WITH points AS (
    SELECT DISTINCT recording_id, t, value,
        time_bucket(INTERVAL 5 MINUTE, minute, TIMESTAMP '1970-01-01') AS bucket
    FROM {{timed_grouped_samples}} WHERE channel = 'hr' AND isfinite(value)
)
SELECT *,
    row_number() OVER (same ORDER BY t, value) = 1 AS is_first,
    row_number() OVER (same ORDER BY t DESC, value DESC) = 1 AS is_last,
    row_number() OVER (same ORDER BY value, t) = 1 AS is_lowest,
    row_number() OVER (same ORDER BY value DESC, t) = 1 AS is_highest
FROM points
WINDOW same AS (PARTITION BY recording_id, bucket)
QUALIFY is_first OR is_last OR is_lowest OR is_highest
