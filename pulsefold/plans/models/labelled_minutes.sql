-- Accepted flat minutes, with the activity that all diary entries over their 30th second agree on.
SELECT recording_id, deviceid, minute, (
    SELECT if(count(DISTINCT lower(trim(activity))) = 1, min(lower(trim(activity))), NULL)
    FROM activity_labels entry
    WHERE entry.recording_id = minutes.recording_id
        AND epoch(started_at) <= m * 60 + 30 AND epoch(ended_at) > m * 60 + 30
) AS label
FROM {{flat_minutes}} minutes
