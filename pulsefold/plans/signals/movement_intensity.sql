SELECT recording_id, minute, count(*) AS samples, avg(magnitude) AS mean_magnitude,
    avg(greatest(magnitude - 9.80665, 0)) AS enmo, if(avg(distance) < 1e-9, 0, avg(distance)) AS mad
FROM (
    SELECT *, abs(magnitude - avg(magnitude) OVER (PARTITION BY recording_id, m)) AS distance
    FROM {{timed_accelerations}}
)
GROUP BY ALL
