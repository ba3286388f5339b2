-- The anomaly table.
-- Uses: billing_typed_rows, area_weights
WITH shared AS (
    SELECT contract_no, billing_month, coalesce(zone_code, 'ETAGE_INCONNU') AS zone_code,
        coalesce(list_position(['N', 'A', 'I', 'K', 'M', 'E', 'P'], end_code), 0) AS anomaly_type,
        end_date, coalesce(weight, 1)::DECIMAL(6, 4) AS weight, row_id
    FROM billing_typed_rows LEFT JOIN area_weights USING (area_code)
    WHERE contract_no IS NOT NULL AND billing_month IS NOT NULL AND end_code <> 'N'
)
SELECT * EXCLUDE (row_id) FROM shared
QUALIFY row_number() OVER (
    PARTITION BY contract_no, billing_month, zone_code, anomaly_type ORDER BY row_id DESC, weight DESC) = 1
