-- The balance of the latest month with complete data.
-- Uses: zone_balances
SELECT zone_code, period_month, zone_name, customers, supplied, billed, lost, 100 * efficiency AS efficiency_pct,
    loss_index, provenance
FROM zone_balances
WHERE period_month = (SELECT max(period_month) FROM zone_balances WHERE provenance = 'histo+vol_amene')
