-- The channel entries under each opened grouped file's first root group, numbered as stored.
SELECT file_id, place, entry.*
FROM (
    SELECT file_id, unnest(channels) AS entry, generate_subscripts(channels, 1) AS place
    FROM grouped_files WHERE open_error IS NULL
)
QUALIFY entry.root = min(entry.root) OVER (PARTITION BY file_id)
