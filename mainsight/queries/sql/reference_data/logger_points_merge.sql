-- The points after the logger list.
-- Uses: sheet_records
WITH listed AS (
    SELECT DISTINCT ON (point_code)
        printf('%04d', trunc(cells['Id PMAC'].number)::BIGINT) AS point_code, cells['Point de mesure'].text AS name,
        cells
    FROM sheet_records WHERE feed = 'points' AND point_code IS NOT NULL AND name IS NOT NULL ORDER BY sheet_order
)
SELECT point_code, name AS point_name, coalesce(source_code, 'PMAC_LIVE') AS source_code,
    nullif(cells['Groupes Pts Mesure'].text, 'nan') AS point_group,
    cells['Latitude'].number AS latitude, cells['Longitude'].number AS longitude,
    cells['Est points de pression'].is_ticked IS TRUE AS is_pressure, cells['Est Debit'].is_ticked IS TRUE AS is_flow,
    cells['Est Reservoir'].is_ticked IS TRUE AS is_reservoir, cells['Est Modulateur'].is_ticked IS TRUE AS is_regulator,
    regexp_matches(name, '[aA]mont|AMONT') AS is_upstream, regexp_matches(name, '[aA]val|AVAL') AS is_downstream,
    p.point_name IS NULL OR is_active AS is_active,
    CASE WHEN p.point_name IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM listed LEFT JOIN measure_points p USING (point_code)
UNION ALL
SELECT point_code, point_name, source_code, point_group, latitude, longitude, is_pressure, is_flow, is_reservoir,
    is_regulator, NULL, NULL, is_active, 'kept'
FROM measure_points ANTI JOIN listed USING (point_code)
