WITH RECURSIVE clipping AS (
    SELECT pwid, count(*) AS readings, 0 AS rounds, list(value) AS kept
    FROM grouped_samples JOIN {{grouped_identities}} USING (recording_id)
    WHERE channel = 'hr' AND isfinite(value) AND value > 0 AND pwid != 'InvalidPIN'
    GROUP BY pwid
    UNION ALL
    SELECT pwid, readings, rounds + 1, [v FOR v IN kept IF abs(v - mean) - 3 * spread <= 1e-9]
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM clipping)
    WHERE greatest(list_max(kept) - mean, mean - list_min(kept)) - 3 * spread > 1e-9
)
SELECT pwid, readings, len(clipping.kept) AS kept, rounds,
    list_avg(clipping.kept) AS mean, list_stddev_pop(clipping.kept) AS deviation
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY pwid)
