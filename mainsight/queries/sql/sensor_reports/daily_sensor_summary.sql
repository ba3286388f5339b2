-- Statistics per point, day and kind.
-- Uses: point_readings, morning_counters
WITH days AS (
    SELECT point_code, reading_day, kind, count(*) AS readings, 100 * count(*) / 144 AS completeness,
        max(quality) AS quality, min(flow) AS min_flow, avg(flow) AS mean_flow, max(flow) AS max_flow,
        CASE WHEN avg(flow) > 0 THEN 100 * min(flow) / avg(flow) END AS min_pct,
        avg(upstream_pressure) AS mean_upstream, avg(downstream_pressure) AS mean_downstream,
        min(pressure) AS min_pressure, max(pressure) AS max_pressure
    FROM point_readings GROUP BY 1, 2, 3
), counters AS (
    SELECT * FROM morning_counters QUALIFY channel = min(channel) OVER (PARTITION BY point_code, reading_day)
)
SELECT days.*, counter_08h, next_counter_08h, day_volume
FROM days LEFT JOIN counters USING (point_code, reading_day, kind)
