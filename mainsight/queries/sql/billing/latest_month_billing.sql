-- Customers and billed volume per zone in the latest month.
-- Uses: billing_load
SELECT zone_code, billing_month, count(DISTINCT contract_no) AS customers,
    sum(billed_volume * weight) AS billed_volume, avg(weight) AS mean_weight
FROM billing_load
WHERE billing_month = (SELECT max(billing_month) FROM billing_load)
GROUP BY 1, 2
