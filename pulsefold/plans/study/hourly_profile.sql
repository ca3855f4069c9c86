WITH per_wearer AS (
    SELECT pwid, coalesce(site, 'unknown') AS site, isodow(day) >= 6 AS weekend,
        hour(local_time)::INT AS hour, count(*) AS minutes,
        avg(heart_rate) FILTER (heart_rate > 0) AS heart_rate, avg(step_count) AS steps
    FROM {{local_timeline}} GROUP BY ALL
)
SELECT site, weekend, hour, count(*) AS wearers, sum(minutes)::BIGINT AS minutes,
    avg(heart_rate) AS heart_rate, avg(steps) AS steps_per_minute
FROM per_wearer
GROUP BY ALL
