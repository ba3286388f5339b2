-- The volume through each point per month, week and custom period.
-- Uses: point_readings
WITH counters AS (SELECT * FROM point_readings WHERE counter IS NOT NULL),
periods (period_type, period_start, period_end) AS (
    SELECT 'MOIS', date_trunc('month', reading_day)::DATE, last_day(reading_day) FROM counters
    UNION
    SELECT 'SEMAINE', date_trunc('week', reading_day)::DATE, date_trunc('week', reading_day)::DATE + 6 FROM counters
    UNION
    VALUES ('CUSTOM', DATE '2025-12-15', DATE '2026-02-14'), ('CUSTOM', DATE '2026-01-20', DATE '2026-03-10')
), counted AS (
    SELECT * FROM counters JOIN periods ON reading_day BETWEEN period_start AND period_end
    QUALIFY channel = min(channel) OVER (PARTITION BY point_code, period_type, period_start)
)
SELECT point_code, period_type, period_start, period_end, channel,
    first(counter ORDER BY read_at) AS first_counter, last(counter ORDER BY read_at) AS last_counter,
    last_counter - first_counter AS period_volume, (period_end - period_start + 1)::INTEGER AS days,
    period_volume >= 0 AS is_valid
FROM counted
GROUP BY 1, 2, 3, 4, 5
