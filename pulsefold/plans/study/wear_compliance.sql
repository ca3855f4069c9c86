WITH calendar AS (SELECT *, DATE '2024-02-26' + unnest(range(21))::INT AS day FROM wearers),
expected AS (
    SELECT pwid, day, coalesce(worn_minutes, 0) >= 30 AS worn,
        count(*) FILTER (worn) OVER (PARTITION BY pwid ORDER BY day) AS worn_so_far
    FROM calendar LEFT JOIN {{wearer_days}} USING (pwid, day)
    WHERE day >= enrolled_on AND (left_on IS NULL OR day <= left_on)
),
lapses AS (
    SELECT *, count(*) FILTER (NOT worn) OVER (PARTITION BY pwid, worn_so_far) AS lapse
    FROM expected
)
SELECT pwid, site, count(day) AS expected_days, count(*) FILTER (worn) AS worn_days,
    worn_days / nullif(expected_days, 0) AS share, coalesce(max(lapse), 0) AS longest_lapse
FROM wearers LEFT JOIN lapses USING (pwid)
GROUP BY pwid, site
