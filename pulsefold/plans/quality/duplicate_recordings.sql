-- Compares the samples themselves, where the job compares fingerprints.
WITH contents AS (
    SELECT recording_id, count(*) AS samples,
        list_sort(list((channel, coalesce(t, 'nan'), coalesce(value, 'nan')))) AS content
    FROM grouped_samples GROUP BY ALL
)
SELECT recording_id, min(recording_id) OVER same AS original, count(*) OVER same AS copies, samples
FROM contents
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
