-- Flat samples with a usable time, with the number (m) and the start of their minute.
SELECT *, floor(t / 60)::BIGINT AS m, make_timestamp(m * 60000000) AS minute
FROM (SELECT * REPLACE (if(isfinite(t) AND abs(t) <= 9223372036, t, NULL) AS t) FROM flat_samples)
WHERE t IS NOT NULL
