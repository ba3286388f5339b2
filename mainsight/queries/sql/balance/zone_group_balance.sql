-- The monthly balance of each group of linked zones, without its roll-up zones.
-- Uses: water_balance_load, linked_zone_groups
WITH members AS (
    SELECT g.*, category IS NOT DISTINCT FROM 'Agrégation' AS is_rollup,
        count(*) FILTER (category = 'Agrégation') OVER (PARTITION BY group_code) AS rollups
    FROM linked_zone_groups g JOIN service_units ON unit_type = 'zone' AND unit_code = zone_code
)
SELECT group_code, period_month, count(*) AS zones, sum(b.supplied) AS supplied, sum(b.billed) AS billed,
    sum(b.supplied) - sum(b.billed) AS lost, max(rollups) AS rollup_zones,
    CASE WHEN sum(b.supplied) > 0 THEN sum(b.billed) / sum(b.supplied) END AS efficiency,
    count(*) = max(group_zones - rollups) AS is_complete
FROM water_balance_load b JOIN members USING (zone_code)
WHERE b.supplied IS NOT NULL AND b.billed IS NOT NULL AND NOT is_rollup
GROUP BY 1, 2
