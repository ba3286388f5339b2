-- How the figures of the two origins pair up.
-- Uses: workbook_kpi_load, approved_entries_load
SELECT province_code, period_month, coalesce(w.data_type, e.data_type) AS data_type,
    count(*) - count(e.origin) AS workbook_only, count(*) - count(w.origin) AS entry_only,
    count(w.origin || e.origin) AS in_both,
    count(w.origin || e.origin) FILTER (w.raw_value IS DISTINCT FROM e.raw_value) AS differing,
    count(DISTINCT centre_code) AS centres
FROM (SELECT * FROM workbook_kpi_load WHERE centre_code <> 'AGREG_DP') w
FULL JOIN approved_entries_load e USING (period_month, province_code, centre_code, type_code)
GROUP BY 1, 2, 3
