-- Timed heart-rate samples in which the watch found a pulse.
SELECT * FROM {{timed_grouped_samples}} WHERE channel = 'hr' AND isfinite(value) AND value > 0
