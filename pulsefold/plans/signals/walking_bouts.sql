WITH steps AS (
    SELECT recording_id, t, t - lag(t) OVER (PARTITION BY recording_id ORDER BY t) AS pause
    FROM {{timed_grouped_samples}} WHERE channel = 'step'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 5) OVER (PARTITION BY recording_id ORDER BY t) AS bout
    FROM steps
),
bouts AS (
    SELECT recording_id, min(t) AS start_t, max(t) AS end_t, count(*) AS steps
    FROM numbered GROUP BY recording_id, bout HAVING count(*) >= 30
)
SELECT bouts.*, 60 * (steps - 1) / nullif(end_t - start_t, 0) AS cadence, avg(value) AS heart_rate
FROM bouts
LEFT JOIN {{timed_pulses}} p ON p.recording_id = bouts.recording_id AND t BETWEEN start_t AND end_t
GROUP BY ALL
