-- What the figure tables hold per origin and province.
-- Uses: named_figures
SELECT data_type, origin, province_code, count(*) AS row_count, count(*) FILTER (is_province_total) AS total_rows,
    count(DISTINCT centre_code) AS centres, count(DISTINCT type_code) AS types,
    min(period_month) AS first_month, max(period_month) AS last_month
FROM named_figures
GROUP BY 1, 2, 3
