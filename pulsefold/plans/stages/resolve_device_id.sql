SELECT recording_id, id_kind, id_text, coalesce(id_text, 'unknown') AS deviceid FROM flat_recordings
