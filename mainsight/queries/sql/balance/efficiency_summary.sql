-- The balance by provenance, by zone and by recent month.
-- Uses: water_balance_load
WITH members AS (
    SELECT 'provenance' AS grain, provenance AS member, * FROM water_balance_load
    UNION ALL
    SELECT 'zone', zone_code, * FROM water_balance_load
    UNION ALL
    SELECT 'month', strftime(period_month, '%Y-%m'), * FROM water_balance_load WHERE year(period_month) >= 2025
    QUALIFY dense_rank() OVER (ORDER BY period_month DESC) <= 12
)
SELECT grain, member, count(*) AS row_count, min(period_month) AS first_month, max(period_month) AS last_month,
    count(supplied) AS with_supplied, count(billed) AS with_billed, sum(supplied) AS supplied, sum(billed) AS billed,
    avg(efficiency) AS mean_efficiency
FROM members
GROUP BY 1, 2
