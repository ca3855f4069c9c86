WITH verdicts AS (
    SELECT 'grouped' AS layout, uploaded_at, status, samples
    FROM {{validate_grouped}} JOIN grouped_recordings USING (recording_id)
    UNION ALL
    SELECT 'flat', uploaded_at, status, samples
    FROM {{validate_flat}} JOIN flat_recordings USING (recording_id)
),
dated AS (
    SELECT layout, strftime(timezone('UTC', uploaded_at), '%Y-%m-%d') AS day, status, samples
    FROM verdicts
),
totals AS (
    SELECT layout, day, status, count(*) AS recordings, sum(samples)::BIGINT AS samples
    FROM (
        FROM dated
        UNION ALL SELECT layout, 'all', status, samples FROM dated
        UNION ALL SELECT layout, 'all', 'all', samples FROM dated
        UNION ALL SELECT 'all', 'all', 'all', samples FROM dated
    )
    GROUP BY ALL
)
SELECT *, recordings / (
    SELECT count(*) FROM dated
    WHERE totals.layout IN ('all', dated.layout) AND totals.day IN ('all', dated.day)
) AS share
FROM totals
