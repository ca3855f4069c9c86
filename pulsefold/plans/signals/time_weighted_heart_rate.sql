WITH readings AS (
    SELECT recording_id, m, t, avg(value) AS value,
        lead(t) OVER (PARTITION BY recording_id ORDER BY t) AS next_t
    FROM {{timed_pulses}} GROUP BY recording_id, m, t
),
pieces AS (
    SELECT *, least(next_t, t + 60, slot * 60 + 60) - greatest(t, slot * 60) AS held
    FROM (SELECT *, unnest([m, m + 1]) AS slot FROM readings WHERE next_t IS NOT NULL)
)
SELECT recording_id, make_timestamp(slot * 60000000) AS minute,
    sum(held) AS seconds, sum(value * held) / sum(held) AS heart_rate
FROM pieces
WHERE held > 0
GROUP BY ALL
