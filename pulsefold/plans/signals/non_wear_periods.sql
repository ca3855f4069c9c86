WITH still AS (
    SELECT recording_id, minute, m - row_number() OVER (PARTITION BY recording_id ORDER BY m) AS run
    FROM {{timed_accelerations}}
    GROUP BY recording_id, m, minute
    HAVING count(DISTINCT t) >= 3
        AND max(x) - min(x) <= 0.125 AND max(y) - min(y) <= 0.125 AND max(z) - min(z) <= 0.125
)
SELECT recording_id, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS minutes
FROM still
GROUP BY recording_id, run
HAVING count(*) >= 10
