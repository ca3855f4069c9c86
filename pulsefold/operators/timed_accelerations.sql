-- Timed flat samples with three finite axes, and their magnitude.
SELECT *, sqrt(x * x + y * y + z * z) AS magnitude
FROM {{timed_flat_samples}}
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
