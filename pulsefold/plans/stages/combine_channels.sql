SELECT recording_id, minute, mean AS heart_rate, events AS step_count
FROM {{minute_mean}} FULL JOIN {{minute_event_count}} USING (recording_id, minute)
