WITH windows AS (
    SELECT pwid, day, avg(heart_rate) OVER ten AS resting, minute AS window_start
    FROM {{local_timeline}}
    WHERE heart_rate > 0 AND step_count = 0
    WINDOW ten AS (
        PARTITION BY pwid ORDER BY minute RANGE BETWEEN CURRENT ROW AND INTERVAL 9 MINUTE FOLLOWING
    )
    QUALIFY count(*) OVER ten = 10
),
days AS (
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY pwid, day ORDER BY resting, window_start) = 1
)
SELECT *, avg(resting) OVER week AS baseline, count(*) OVER week AS baseline_days
FROM days
WINDOW week AS (
    PARTITION BY pwid ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
