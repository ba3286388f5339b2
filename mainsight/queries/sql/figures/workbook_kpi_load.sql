-- The figures from workbooks.
-- Uses: workbook_cell_checks
SELECT DISTINCT ON (period_month, c.province_code, centre_code, type_code)
    period_month, c.province_code, centre_code, type_code, data_type, raw_value,
    CASE t.unit WHEN 'count' THEN try_cast(trunc(raw_value) AS BIGINT) END AS complaint_count,
    CASE t.unit WHEN 'hours' THEN raw_value END AS outage_hours,
    CASE t.unit WHEN 'days' THEN raw_value END AS handling_days,
    'excel_legacy' AS origin, file_name
FROM workbook_cell_checks c LEFT JOIN code_lists t ON t.code = type_code AND t.list_name = 'complaint'
WHERE outcome = 'valide'
ORDER BY file_name DESC, sheet_name DESC, row_no DESC, col_no DESC
