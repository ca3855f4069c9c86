SELECT pwid, day, count(*) AS recorded_minutes,
    count(*) FILTER (heart_rate > 0) AS worn_minutes,
    avg(heart_rate) FILTER (heart_rate > 0) AS mean_heart_rate,
    max(heart_rate) FILTER (heart_rate > 0) AS max_heart_rate,
    sum(step_count)::BIGINT AS steps,
    if(count(step_count) >= 30, list_avg(max(step_count, 30)), NULL) AS peak_cadence
FROM {{local_timeline}}
GROUP BY ALL
