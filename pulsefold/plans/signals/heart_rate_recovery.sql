WITH minutes AS {{grouped_minutes}},
active AS (
    SELECT *, m - row_number() OVER (PARTITION BY recording_id ORDER BY m) AS run
    FROM minutes WHERE step_count >= 60
),
efforts AS (
    SELECT recording_id, max(minute) AS last_minute, pwid, count(*) AS minutes,
        max(heart_rate) FILTER (heart_rate > 0) AS peak, max(m) AS end_m
    FROM active GROUP BY recording_id, pwid, run HAVING count(*) >= 3
),
rests AS (
    SELECT recording_id, end_m,
        max(heart_rate) FILTER (m = end_m + 3 AND heart_rate > 0) AS recovered
    FROM efforts JOIN minutes USING (recording_id)
    WHERE m - end_m BETWEEN 1 AND 3 AND step_count < 20
    GROUP BY ALL HAVING count(*) = 3
)
SELECT * EXCLUDE (end_m), peak - recovered AS fall
FROM efforts LEFT JOIN rests USING (recording_id, end_m)
