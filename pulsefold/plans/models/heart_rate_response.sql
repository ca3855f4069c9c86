WITH minutes AS (SELECT * EXCLUDE (steps) FROM {{grouped_minutes}} WHERE pwid != 'InvalidPIN'),
earlier AS (
    SELECT recording_id, m + lag_minutes AS m, lag_minutes, step_count AS steps
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_minutes FROM minutes)
),
lines AS (
    SELECT pwid, lag_minutes, count(*) AS pairs,
        regr_intercept(heart_rate, steps) AS a, regr_slope(heart_rate, steps) AS b,
        if(count(DISTINCT heart_rate) > 1, regr_r2(heart_rate, steps), NULL) AS r2
    FROM minutes JOIN earlier USING (recording_id, m)
    WHERE heart_rate > 0 AND steps IS NOT NULL
    GROUP BY ALL
    HAVING pairs >= 20 AND count(DISTINCT steps) > 1
)
SELECT pwid, lag_minutes, pairs, if(abs(a) < 1e-12, 0, a) AS intercept,
    if(abs(b) < 1e-12, 0, b) AS slope, if(r2 < 1e-12, 0, r2) AS r_squared
FROM lines
