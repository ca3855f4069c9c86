WITH RECURSIVE uses AS (
    SELECT pwid, string_split(recording_id, '/') AS parts,
        if(len(parts) >= 5, parts[-4], NULL) AS watch
    FROM {{grouped_identities}} WHERE pwid != 'InvalidPIN'
),
links AS (SELECT DISTINCT a.pwid AS here, b.pwid AS there FROM uses a JOIN uses b USING (watch)),
reach AS (
    SELECT pwid, pwid AS here FROM uses
    UNION
    SELECT pwid, there FROM reach JOIN links USING (here)
),
members AS (SELECT pwid, min(here) AS family FROM reach GROUP BY ALL),
families AS (
    SELECT family, count(DISTINCT pwid) AS pins, count(DISTINCT watch) AS watches,
        count(*) AS recordings
    FROM uses JOIN members USING (pwid) GROUP BY ALL
)
FROM members JOIN families USING (family)
