WITH RECURSIVE legs AS MATERIALIZED (
    SELECT pulocationid AS origin_id, dolocationid AS destination_id,
        list(secs ORDER BY secs)[(count(*) + 1) // 2] AS direct_secs
    FROM located
    WHERE plausible AND listed AND pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 3
),
paths (origin_id, destination_id, path_secs, leg_count) USING KEY (origin_id, destination_id) AS (
    SELECT origin_id, destination_id, direct_secs, 1 FROM legs
    UNION ALL
    SELECT paths.origin_id, legs.destination_id, min(paths.path_secs + direct_secs),
        min(paths.leg_count) + 1
    FROM paths
    JOIN legs ON legs.origin_id = paths.destination_id AND legs.destination_id <> paths.origin_id
    LEFT JOIN recurring.paths known
        ON known.origin_id = paths.origin_id AND known.destination_id = legs.destination_id
    WHERE known.path_secs IS NULL OR paths.path_secs + direct_secs < known.path_secs
    GROUP BY paths.origin_id, legs.destination_id
)
SELECT * FROM paths LEFT JOIN legs USING (origin_id, destination_id)
