WITH flat AS (
    FROM {{flat_minutes}} WHERE deviceid != 'unknown'
    QUALIFY row_number() OVER (PARTITION BY deviceid, minute ORDER BY recording_id) = 1
),
pairs AS (
    SELECT pwid, g.heart_rate - flat.heart_rate AS d,
        g.step_count AS ours, flat.step_count AS theirs
    FROM {{wearer_timeline}} g JOIN wearers USING (pwid) JOIN flat USING (deviceid, minute)
    WHERE g.heart_rate > 0 AND flat.heart_rate > 0
)
SELECT pwid, count(*) AS minutes, avg(d) AS bias, avg(abs(d)) AS mean_error,
    stddev_samp(d) AS deviation, sum(ours)::BIGINT AS grouped_steps,
    (sum(theirs) FILTER (ours IS NOT NULL))::BIGINT AS flat_steps
FROM pairs
GROUP BY ALL
