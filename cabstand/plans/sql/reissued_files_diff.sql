WITH newest AS (
    SELECT * FROM yellow_reissues QUALIFY revision = max(revision) OVER (PARTITION BY source_file)
),
unchanged AS (
    SELECT * FROM yellow_trips INTERSECT ALL SELECT * EXCLUDE (revision) FROM newest
),
sizes AS (
    SELECT source_file, revision,
        (SELECT count(*) FROM yellow_trips y WHERE y.source_file = n.source_file) AS original_rows,
        count(*) AS reissued_rows,
        (SELECT count(*) FROM unchanged u WHERE u.source_file = n.source_file) AS unchanged_rows
    FROM newest n
    GROUP BY source_file, revision
)
SELECT *, original_rows - unchanged_rows AS removed_rows,
    reissued_rows - unchanged_rows AS added_rows
FROM sizes
