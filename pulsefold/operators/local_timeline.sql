-- The timeline of wearers on the roster, with their local time and day.
WITH roster AS (
    SELECT *,
        if(time_zone IN (SELECT name FROM pg_timezone_names()), time_zone, 'UTC') AS known_zone
    FROM wearers
)
SELECT *, timezone(known_zone, timezone('UTC', minute)) AS local_time, local_time::DATE AS day
FROM {{wearer_timeline}} JOIN roster USING (pwid)
