SELECT recording_id, minute, count(*) AS samples,
    avg(heart_rate) FILTER (isfinite(heart_rate)) AS heart_rate,
    avg(x) FILTER (isfinite(x)) AS x,
    avg(y) FILTER (isfinite(y)) AS y,
    avg(z) FILTER (isfinite(z)) AS z,
    trunc(coalesce(sum(steps) FILTER (isfinite(steps)), 0))::BIGINT AS step_count
FROM {{timed_flat_samples}}
GROUP BY ALL
