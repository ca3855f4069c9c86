WITH grouped_samples AS (
    SELECT file_id, unnest(t) AS t, unnest(readings) AS reading
    FROM {{first_channels}} WHERE sensor = 'Step_count' AND len(t) = len(readings)
),
ordered AS (
    SELECT *,
        lag(reading) OVER (PARTITION BY file_id, isfinite(reading) ORDER BY t, reading) AS prior
    FROM {{timed_grouped_samples}}
)
SELECT file_id, minute, count(*) AS counted_steps,
    coalesce(sum(
        CASE WHEN prior IS NULL THEN 1 WHEN reading < prior THEN reading ELSE reading - prior END
    ) FILTER (isfinite(reading)), 0) AS counter_steps
FROM ordered
GROUP BY ALL
