WITH minutes AS {{grouped_upload_minutes}}
SELECT path, timestamp,
    CASE WHEN a.file_id IS NULL THEN 'insert' WHEN b.file_id IS NULL THEN 'delete'
         ELSE 'update' END AS change,
    a.heart_rate AS old_heart_rate, b.heart_rate AS new_heart_rate,
    a.step_count AS old_step_count, b.step_count AS new_step_count
FROM (FROM minutes WHERE is_oldest) a
FULL JOIN (FROM minutes WHERE is_newest) b USING (path, timestamp)
WHERE change != 'update'
    OR a.heart_rate IS DISTINCT FROM b.heart_rate
    OR a.step_count IS DISTINCT FROM b.step_count
