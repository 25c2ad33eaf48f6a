WITH RECURSIVE links AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination
    FROM located
    WHERE listed AND pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) = 1
),
neighbours (here, there) AS (
    SELECT locationid, main_destination FROM links
    UNION ALL
    SELECT main_destination, locationid FROM links
),
reached (locationid, here) AS (
    SELECT locationid, locationid FROM zone_lookup
    UNION
    SELECT locationid, there FROM reached JOIN neighbours USING (here)
)
SELECT locationid, main_destination, min(here) AS region_id, count(*) AS region_zones
FROM reached LEFT JOIN links USING (locationid)
GROUP BY ALL
