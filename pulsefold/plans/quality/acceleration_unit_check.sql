SELECT recording_id, count(*) AS samples, median(sqrt(x * x + y * y + z * z)) AS median_magnitude,
    CASE WHEN median_magnitude < 3 THEN 'g' WHEN median_magnitude >= 100 THEN 'mg'
         ELSE 'm/s2' END AS likely_unit,
    CASE likely_unit WHEN 'g' THEN 9.80665 WHEN 'mg' THEN 0.00980665 ELSE 1 END::DOUBLE AS factor
FROM flat_samples
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
GROUP BY recording_id
