WITH dense AS (
    SELECT *, magnitude - avg(magnitude) OVER same AS swing, 2 * pi() * (t - m * 60) / 60 AS angle
    FROM {{timed_accelerations}}
    WINDOW same AS (PARTITION BY recording_id, m)
    QUALIFY count(*) OVER same >= 300
),
spectra AS (
    SELECT recording_id, minute, k, count(*) AS samples,
        sqrt(sum(swing * cos(k * angle)) ** 2 + sum(swing * sin(k * angle)) ** 2) * 2 / count(*)
            AS size,
        coalesce(sum(steps) FILTER (isfinite(steps)), 0) AS steps
    FROM (SELECT *, unnest(generate_series(30, 240)) AS k FROM dense)
    GROUP BY ALL
),
strongest AS (
    FROM spectra QUALIFY size >= max(size) OVER (PARTITION BY recording_id, minute) - 1e-9
)
SELECT recording_id, minute, samples, k::INT AS cycles_per_minute,
    if(size < 1e-9, 0, size) AS amplitude, steps
FROM strongest
QUALIFY k = min(k) OVER (PARTITION BY recording_id, minute)
