-- The calendar as seen on 1 April 2026.
WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(min(year(period_month)), 2020), 1, 1),
        make_date(greatest(max(year(period_month)), 2030), 12, 31),
        INTERVAL 1 DAY))::DATE AS day
    FROM entry_batches
)
SELECT day AS calendar_day, strftime(day, '%Y%m%d')::INTEGER AS date_key,
    ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre', 'Novembre',
     'Décembre'][month(day)] AS month_name,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(day)] AS weekday_name,
    'T' || quarter(day) AS quarter_label, strftime(day, '%Y-%m') AS year_month,
    month_name || ' ' || year(day) AS month_label, strftime(day, '%m - ') || month_name AS ordered_month,
    isodow(day) > 5 AS is_weekend,
    month(day) * 100 + day(day) IN (101, 111, 501, 730, 814, 820, 821, 1106, 1118) AS is_holiday,
    day = '2026-04-01' AS is_today, year_month = '2026-04' AS is_this_month, year(day) = 2026 AS is_this_year,
    (day(day) = 1 AND year(day) BETWEEN 2024 AND 2030)
        OR day IN (SELECT period_month FROM entry_batches) AS is_entry_period
FROM days
