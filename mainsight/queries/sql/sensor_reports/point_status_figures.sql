-- The status map on 1 April 2026, without its free-text tooltip.
-- Uses: latest_readings, trailing_week_stats, point_catalog
SELECT point_code,
    CASE WHEN is_regulator THEN 'Modulateur' WHEN is_reservoir THEN 'Reservoir' WHEN is_pressure THEN 'Pression'
         WHEN is_flow THEN 'Debit' ELSE 'Autre' END AS point_type,
    CASE WHEN greatest(flow_at, pressure_at, counter_at) > '2026-03-31 22:00:00' THEN 'ACTIF'
         WHEN greatest(flow_at, pressure_at, counter_at) > '2026-03-31' THEN 'RECENT'
         WHEN greatest(flow_at, pressure_at, counter_at) > '2026-03-25' THEN 'ANCIEN' ELSE 'INACTIF' END AS status,
    greatest(flow_at, pressure_at, counter_at, volume_at) AS last_activity,
    last_flow, last_pressure, last_counter, last_volume, mean_flow, mean_pressure, readings, good_pct,
    label_list, group_list, TIMESTAMP '2026-04-01' AS refreshed_at
FROM measure_points
JOIN point_catalog USING (point_code)
LEFT JOIN latest_readings USING (point_code)
LEFT JOIN trailing_week_stats USING (point_code)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
