-- Every observed minute of each accepted flat recording. printf rounds by the exact binary value.
WITH means AS (
    SELECT recording_id, deviceid, m, minute,
        avg(heart_rate) FILTER (NOT isnan(heart_rate)) AS heart_rate,
        avg(x) FILTER (NOT isnan(x)) AS x,
        avg(y) FILTER (NOT isnan(y)) AS y,
        avg(z) FILTER (NOT isnan(z)) AS z,
        coalesce(sum(steps) FILTER (NOT isnan(steps)), 0) AS steps
    FROM {{timed_flat_samples}} JOIN {{flat_verdicts}} USING (recording_id)
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT recording_id, deviceid, m, minute,
    round_even(heart_rate, 0)::BIGINT AS heart_rate,
    if(isfinite(x), printf('%.2f', x)::DOUBLE + 0.0::DOUBLE, NULL) AS x,
    if(isfinite(y), printf('%.2f', y)::DOUBLE + 0.0::DOUBLE, NULL) AS y,
    if(isfinite(z), printf('%.2f', z)::DOUBLE + 0.0::DOUBLE, NULL) AS z,
    trunc(steps)::BIGINT AS step_count
FROM means
