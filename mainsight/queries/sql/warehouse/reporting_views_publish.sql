-- The number of rows of every published view.
-- Uses: reading_series, daily_min_flow, daily_volume, regulator_pressures, monthly_counter_volume, group_totals
-- Uses: pseudo_efficiency, point_catalog, zone_consumption, zone_anomalies, zone_meter_age, customer_main_zone
-- Uses: monthly_efficiency, efficiency_trend, loss_share, indicator_report, complaint_report
SELECT 'reading_series' AS view_name, count(*) AS row_count FROM reading_series
UNION ALL SELECT 'daily_min_flow', count(*) FROM daily_min_flow
UNION ALL SELECT 'daily_volume', count(*) FROM daily_volume
UNION ALL SELECT 'regulator_pressures', count(*) FROM regulator_pressures
UNION ALL SELECT 'monthly_counter_volume', count(*) FROM monthly_counter_volume
UNION ALL SELECT 'group_totals', count(*) FROM group_totals
UNION ALL SELECT 'pseudo_efficiency', count(*) FROM pseudo_efficiency
UNION ALL SELECT 'point_catalog', count(*) FROM point_catalog
UNION ALL SELECT 'zone_consumption', count(*) FROM zone_consumption
UNION ALL SELECT 'zone_anomalies', count(*) FROM zone_anomalies
UNION ALL SELECT 'zone_meter_age', count(*) FROM zone_meter_age
UNION ALL SELECT 'customer_main_zone', count(*) FROM customer_main_zone
UNION ALL SELECT 'monthly_efficiency', count(*) FROM monthly_efficiency
UNION ALL SELECT 'efficiency_trend', count(*) FROM efficiency_trend
UNION ALL SELECT 'loss_share', count(*) FROM loss_share
UNION ALL SELECT 'indicator_report', count(*) FROM indicator_report
UNION ALL SELECT 'complaint_report', count(*) FROM complaint_report
