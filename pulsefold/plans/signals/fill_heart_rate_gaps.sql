WITH minutes AS {{grouped_minutes}},
measured AS (SELECT recording_id, m, heart_rate FROM minutes WHERE heart_rate IS NOT NULL),
lines AS (
    SELECT here.*, if(
        b.m - a.m <= 6 AND a.heart_rate > 0 AND b.heart_rate > 0,
        a.heart_rate + (b.heart_rate - a.heart_rate) * (here.m - a.m) / (b.m - a.m), NULL
    ) AS line
    FROM minutes here
    ASOF LEFT JOIN measured a ON here.recording_id = a.recording_id AND here.m > a.m
    ASOF LEFT JOIN measured b ON here.recording_id = b.recording_id AND here.m < b.m
)
SELECT recording_id, minute, coalesce(heart_rate, line) AS heart_rate,
    CASE WHEN lines.heart_rate IS NOT NULL THEN 'measured' WHEN line IS NOT NULL THEN 'filled'
         ELSE 'missing' END AS source
FROM lines
