-- The balance table.
-- Uses: efficiency_history_rows, supply_matrix_rows
WITH history AS (
    SELECT DISTINCT ON (zone_code, period_month) * FROM efficiency_history_rows WHERE reject_reason IS NULL
    ORDER BY file_name DESC, sheet_name DESC, row_no DESC
), supply AS (
    SELECT DISTINCT ON (zone_code, period_month) * FROM supply_matrix_rows
    WHERE reject_reason IS NULL AND supplied IS NOT NULL
    ORDER BY file_name DESC, sheet_name DESC, row_no DESC, col_no DESC
), merged AS (
    SELECT zone_code, period_month, customers, coalesce(supply.supplied, history.supplied) AS supplied, billed,
        efficiency
    FROM history FULL JOIN supply USING (zone_code, period_month)
)
SELECT zone_code, period_month, customers, supplied, billed, supplied - billed AS lost,
    round(efficiency::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS efficiency, length_km,
    CASE WHEN lost > 0 AND length_km > 0 THEN lost / length_km / 30 END AS loss_index,
    CASE WHEN customers IS NOT NULL AND supplied IS NOT NULL THEN 'histo+vol_amene'
         WHEN customers IS NOT NULL THEN 'histo_seul' WHEN supplied IS NOT NULL THEN 'vol_amene_seul'
         ELSE 'inconnue' END AS provenance
FROM merged JOIN service_units ON unit_type = 'zone' AND unit_code = zone_code
