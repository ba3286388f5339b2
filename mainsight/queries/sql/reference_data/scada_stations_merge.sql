-- The points after the station list.
-- Uses: station_records
WITH listed AS (SELECT DISTINCT ON (point_code) * FROM station_records WHERE name IS NOT NULL ORDER BY sheet_order)
SELECT point_code, name AS point_name, coalesce(source_code, 'PCWIN') AS source_code, group_name AS point_group,
    regexp_matches(name, '(?i)reserv|res |depart|sortie') AS is_reservoir,
    p.point_name IS NOT NULL AND is_regulator AS is_regulator,
    name ILIKE '%amont%' AS is_upstream, name ILIKE '%aval%' AS is_downstream,
    NOT regexp_matches(name, '^\d+[\s\pZ]') AS is_aggregate, p.point_name IS NULL OR is_active AS is_active,
    CASE WHEN p.point_name IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM listed LEFT JOIN measure_points p USING (point_code)
UNION ALL
SELECT point_code, point_name, source_code, point_group, is_reservoir, is_regulator, NULL, NULL, NULL, is_active, 'kept'
FROM measure_points ANTI JOIN listed USING (point_code)
