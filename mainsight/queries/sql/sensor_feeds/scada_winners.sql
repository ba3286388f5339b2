-- The valid archive values since 2026 that win their point, channel and time.
-- Uses: scada_variable_catalog
SELECT 'PCWIN_' || station.station_id AS point_code, channel, read_at, kind, variable_id, unit, raw_value,
    is_upstream, is_downstream,
    CASE WHEN raw_value NOT BETWEEN 0 AND normal AND normal IS NOT NULL THEN 'SUSPECT' ELSE 'GOOD' END AS quality
FROM scada_archive
JOIN (SELECT variable_id, unit, unnest(stations) AS station FROM scada_variables) USING (variable_id)
JOIN scada_variable_catalog USING (variable_id)
LEFT JOIN (VALUES ('PRESSION', 20, 100), ('DEBIT', 5000, 50000), ('VOLUME', 100000, 1000000),
                  ('INDEX', 999999999999, 999999999999)) AS limits (kind, normal, most) USING (kind)
WHERE read_at >= '2026-01-01' AND abs(raw_value) <= coalesce(most, 'inf'::DOUBLE)
  AND 'PCWIN_' || station.station_id IN (SELECT p.point_code FROM measure_points p)
QUALIFY row_number() OVER (PARTITION BY point_code, channel, read_at ORDER BY variable_id DESC, raw_value DESC) = 1
