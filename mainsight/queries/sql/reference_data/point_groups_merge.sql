-- The memberships after the station list.
-- Uses: station_records, scada_stations_merge
WITH candidates AS (
    SELECT group_name, point_code, 1::DECIMAL(6, 3) AS coefficient, 0 AS position
    FROM station_records SEMI JOIN scada_stations_merge USING (point_code) WHERE group_name IS NOT NULL
    UNION ALL
    SELECT entry.group_name, point_code, entry.coefficient, position
    FROM (SELECT point_code, unnest(memberships) AS entry, generate_subscripts(memberships, 1) AS position
          FROM measure_points)
), named AS (
    SELECT DISTINCT group_name, dense_rank() OVER (ORDER BY group_name) AS display_order
    FROM station_records WHERE group_name IS NOT NULL
)
SELECT DISTINCT ON (group_name, point_code) group_name, point_code, coefficient, display_order
FROM candidates LEFT JOIN named USING (group_name)
ORDER BY position
