-- The sizes of the stored lists after all their loads.
-- Uses: calendar_build, logger_points_merge, scada_stations_merge, channel_labels_merge, point_groups_merge
-- Uses: area_bridge_load, zone_lengths_update, sector_lengths_update
SELECT 'calendar' AS table_name, count(*) AS row_count FROM calendar_build
UNION ALL SELECT 'points', count(*)
    FROM (SELECT point_code FROM logger_points_merge UNION SELECT point_code FROM scada_stations_merge)
UNION ALL SELECT 'channel_labels', count(*) FROM channel_labels_merge
UNION ALL SELECT 'group_members', count(*) FROM point_groups_merge
UNION ALL SELECT 'areas', count(*)
    FROM (SELECT unit_code FROM service_units WHERE unit_type = 'area' UNION SELECT area_code FROM area_bridge_load)
UNION ALL SELECT 'area_zones', count(*) FROM area_bridge_load
UNION ALL SELECT 'zones', count(*) + 1 FROM zone_lengths_update
UNION ALL SELECT 'sectors', count(*) + 1 FROM sector_lengths_update
