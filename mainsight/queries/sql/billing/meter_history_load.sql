-- The runs of months in which a contract had one meter.
-- Uses: billing_values
WITH months AS (
    SELECT contract_no, date_trunc('month', end_date)::DATE AS billing_month, meter_no, fitted_date
    FROM billing_values WHERE contract_no IS NOT NULL AND end_date IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY contract_no, billing_month)
), runs AS (
    SELECT contract_no, meter_no, min(billing_month) AS valid_from, count(*) AS months,
        arg_max(fitted_date, billing_month) AS fitted_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY contract_no ORDER BY billing_month)
            - row_number() OVER (PARTITION BY contract_no, meter_no ORDER BY billing_month) AS others_before
        FROM months
    )
    GROUP BY contract_no, meter_no, others_before
)
SELECT contract_no, (row_number() OVER in_order)::INTEGER AS version_no, meter_no, fitted_date, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current, months
FROM runs
WINDOW in_order AS (PARTITION BY contract_no ORDER BY valid_from)
