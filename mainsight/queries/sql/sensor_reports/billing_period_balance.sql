-- The volume through each reservoir over every meter-reading period.
-- Uses: point_readings, billing_typed_rows
WITH periods AS (
    SELECT start_date AS period_start, end_date AS period_end, count(DISTINCT contract_no) AS contracts
    FROM billing_typed_rows WHERE days > 0 GROUP BY 1, 2
), counted AS (
    SELECT * FROM point_readings JOIN periods ON reading_day BETWEEN period_start AND period_end
    WHERE counter IS NOT NULL AND is_reservoir
    QUALIFY channel = min(channel) OVER (PARTITION BY point_code, period_start, period_end)
)
SELECT point_code, period_start, period_end, contracts, channel, min(read_at) AS first_at, max(read_at) AS last_at,
    arg_min(counter, read_at) AS first_counter, arg_max(counter, read_at) AS last_counter,
    last_counter - first_counter AS period_volume, (period_end - period_start + 1)::INTEGER AS days,
    period_volume >= 0 AS is_valid
FROM counted
GROUP BY 1, 2, 3, 4, 5
