-- Follows the recurrence reading by reading, each minute going on from the one before it.
WITH RECURSIVE readings AS (
    SELECT recording_id, m, minute, t, avg(value) AS value FROM {{timed_pulses}} GROUP BY ALL
),
minutes AS MATERIALIZED (
    SELECT recording_id, minute, list({t: t, level: value} ORDER BY t) AS own,
        row_number() OVER (PARTITION BY recording_id ORDER BY minute) AS place
    FROM readings GROUP BY recording_id, minute
),
levels AS (
    SELECT recording_id, 0::BIGINT AS place, own[1] AS latest FROM minutes WHERE minutes.place = 1
    UNION ALL
    SELECT minutes.recording_id, minutes.place, list_reduce(
        list_prepend(latest, own),
        lambda a, b: {t: b.t, level: b.level + (a.level - b.level) * exp((a.t - b.t) / 60)}
    )
    FROM levels JOIN minutes
        ON minutes.recording_id = levels.recording_id AND minutes.place = levels.place + 1
)
SELECT recording_id, minute, len(own) AS readings, latest.level AS level
FROM minutes JOIN levels USING (recording_id, place)
