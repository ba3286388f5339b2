-- The consumption table per month and customer category.
-- Uses: billing_load, customer_dimension_load
SELECT billing_month, coalesce(category, '') AS category, count(*) AS row_count,
    count(DISTINCT contract_no) AS customers,
    sum(b.billed_volume * weight) AS billed_volume, count(*) - count(b.billed_volume) AS unbilled_rows,
    count(*) FILTER (b.billed_volume < 0) AS negative_rows
FROM billing_load b JOIN customer_dimension_load USING (contract_no)
GROUP BY 1, 2
