-- The ten indicator types with the most figures.
-- Uses: indicator_report
SELECT type_code, count(*) AS row_count, count(DISTINCT centre_code) AS centres, count(DISTINCT period_month) AS months,
    title, (row_number() OVER (ORDER BY count(*) DESC, type_code))::INTEGER AS list_position
FROM indicator_report
GROUP BY type_code, title
QUALIFY list_position <= 10
