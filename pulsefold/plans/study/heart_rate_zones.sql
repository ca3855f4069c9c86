SELECT pwid, date_trunc('week', day)::DATE AS week, CASE
    WHEN birth_year IS NULL THEN 'unknown'
    WHEN 100 * heart_rate >= 70 * (220 - (year(day) - birth_year)) THEN 'vigorous'
    WHEN 100 * heart_rate >= 50 * (220 - (year(day) - birth_year)) THEN 'moderate'
    ELSE 'light'
END AS zone, count(*) AS minutes, sum(step_count)::BIGINT AS steps
FROM {{local_timeline}}
WHERE heart_rate > 0
GROUP BY ALL
