WITH marked AS (
    SELECT *, abs(value - median(value) OVER (
        PARTITION BY recording_id ORDER BY t, value ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )) > 30 AS spike
    FROM {{timed_pulses}}
)
SELECT recording_id, minute, count(*) AS readings, count(*) FILTER (spike) AS spikes,
    round_even(avg(value) FILTER (NOT spike), 0)::BIGINT AS heart_rate
FROM marked
GROUP BY ALL
