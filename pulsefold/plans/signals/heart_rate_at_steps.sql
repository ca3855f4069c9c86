WITH samples AS {{timed_grouped_samples}},
steps AS (
    SELECT recording_id, t, count(*) AS steps FROM samples WHERE channel = 'step' GROUP BY ALL
),
readings AS (
    SELECT recording_id, t, max(value) AS value
    FROM samples WHERE channel = 'hr' AND isfinite(value) GROUP BY ALL
)
SELECT s.*, if(s.t - r.t <= 30, r.t, NULL) AS hr_t, if(s.t - r.t <= 30, value, NULL) AS heart_rate
FROM steps s ASOF LEFT JOIN readings r ON s.recording_id = r.recording_id AND s.t >= r.t
