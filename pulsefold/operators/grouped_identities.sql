-- Grouped headers with the wearer id that they are published under.
SELECT *, coalesce(if(id_kind IN ('str', 'bytes', 'float64'), id_text, NULL), 'InvalidPIN') AS pwid
FROM grouped_recordings
