-- The billed volume of the exports beside that of the balance sheets.
-- Uses: zone_consumption, zone_balances
SELECT zone_code, period_month,
    CASE WHEN s.provenance IS NULL THEN 'export_only' WHEN e.customers IS NULL THEN 'sheet_only'
        ELSE 'both' END AS presence,
    billed_volume AS export_billed, billed AS sheet_billed, supplied,
    CASE WHEN billed > 0 THEN billed_volume / billed END AS billed_ratio,
    CASE WHEN supplied > 0 THEN billed_volume / supplied END AS export_efficiency
FROM (SELECT *, billing_month AS period_month FROM zone_consumption) e
FULL JOIN (SELECT * FROM zone_balances WHERE is_active) s USING (zone_code, period_month)
