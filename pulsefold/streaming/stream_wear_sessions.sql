WITH readings AS (
    SELECT pwid, t, t - lag(t) OVER (PARTITION BY pwid ORDER BY t) AS gap
    FROM {{timed_pulses}} JOIN {{grouped_identities}} USING (recording_id)
    WHERE pwid != 'InvalidPIN'
)
SELECT pwid, min(t) AS start_t, max(t) AS end_t, count(*) AS readings
FROM (SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY pwid ORDER BY t) AS n FROM readings)
GROUP BY pwid, n
