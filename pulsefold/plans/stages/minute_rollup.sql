SELECT recording_id, minute,
    avg(heart_rate) FILTER (NOT isnan(heart_rate)) AS heart_rate,
    avg(x) FILTER (NOT isnan(x)) AS x,
    avg(y) FILTER (NOT isnan(y)) AS y,
    avg(z) FILTER (NOT isnan(z)) AS z,
    coalesce(sum(steps) FILTER (NOT isnan(steps)), 0) AS steps
FROM {{timed_flat_samples}}
GROUP BY ALL
