-- Each step holds the offset that it arrived at, and the error of the offset that it started from.
WITH RECURSIVE calm AS (
    SELECT deviceid, x, y, z FROM {{flat_minutes}}
    WHERE deviceid != 'unknown' AND step_count = 0
        AND sqrt(x * x + y * y + z * z) > 8.80665 AND sqrt(x * x + y * y + z * z) < 10.80665
),
steps AS (
    SELECT deviceid, count(*) AS minutes, 0 AS step,
        0::DOUBLE AS ox, 0::DOUBLE AS oy, 0::DOUBLE AS oz, 0::DOUBLE AS error
    FROM calm GROUP BY deviceid HAVING count(*) >= 20
    UNION ALL
    SELECT deviceid, minutes, step + 1,
        avg(x - pull * (x - ox)), avg(y - pull * (y - oy)), avg(z - pull * (z - oz)),
        sqrt(avg((reach - 9.80665) ** 2))
    FROM (
        SELECT *, sqrt((x - ox) ** 2 + (y - oy) ** 2 + (z - oz) ** 2) AS reach,
            if(reach = 0, 0, 9.80665 / reach) AS pull
        FROM steps JOIN calm USING (deviceid) WHERE step <= 20
    )
    GROUP BY ALL
)
SELECT deviceid, minutes,
    max(ox) FILTER (step = 20) AS offset_x,
    max(oy) FILTER (step = 20) AS offset_y,
    max(oz) FILTER (step = 20) AS offset_z,
    max(error) FILTER (step = 1) AS error_before,
    max(error) FILTER (step = 21) AS error_after
FROM steps
GROUP BY ALL
