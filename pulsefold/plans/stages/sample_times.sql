SELECT recording_id, t,
    make_timestamp(round_even(usable * 1e6, 0)::BIGINT) AS instant,
    strftime(make_timestamp(floor(usable)::BIGINT * 1000000), '%Y-%m-%dT%H:%M:00Z') AS timestamp,
    (usable IS NULL AND NOT isnan(t)) IS TRUE AS out_of_range
FROM (SELECT *, if(isfinite(t) AND abs(t) <= 9223372036, t, NULL) AS usable FROM flat_samples)
