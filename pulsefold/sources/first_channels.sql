-- The one entry per file and sensor that is read.
SELECT * FROM {{grouped_entries}}
WHERE name = 'Ch_0'
QUALIFY row_number() OVER (PARTITION BY file_id, sensor ORDER BY place) = 1
