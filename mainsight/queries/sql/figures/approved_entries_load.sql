-- The figures from approved entries.
-- Uses: published_types
SELECT DISTINCT ON (period_month, unit_code, published_code)
    period_month, unit_code AS centre_code, published_code AS type_code, c.province_code,
    CASE t.list_name WHEN 'indicator' THEN 'indicateurs' ELSE 'reclamations' END AS data_type,
    raw_value, complaint_count::BIGINT AS complaint_count, outage_hours, handling_days, 'streamlit' AS origin, line_id
FROM entry_lines l
JOIN entry_batches USING (batch_id)
JOIN service_units c ON c.unit_id = centre_id AND c.unit_type = 'centre'
JOIN code_lists p ON p.code = c.province_code AND p.list_name = 'province'
JOIN published_types t ON t.code = l.type_code
WHERE line_state = 'valide_regional' AND published_code IS NOT NULL
  AND CASE t.list_name WHEN 'indicator' THEN raw_value
      ELSE coalesce(l.complaint_count, outage_hours, handling_days) END IS NOT NULL
ORDER BY line_id DESC
