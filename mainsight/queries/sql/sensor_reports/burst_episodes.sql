-- The runs of night-flow alarms over the sensor and survey readings together.
WITH flows AS (
    SELECT point_code, channel, read_at, raw_value AS flow,
        CASE lower(trim(unit)) WHEN 'l/s' THEN 3.6 WHEN 'cuft/hr' THEN 0.028316846592
            WHEN 'ft3/hr' THEN 0.028316846592 ELSE 1 END::DOUBLE AS factor
    FROM (SELECT *, 0 AS is_survey FROM sensor_readings UNION ALL SELECT *, 1 FROM survey_readings)
    WHERE kind = 'DEBIT' AND abs(raw_value) <= 50000 AND source_code IN ('PMAC_LIVE', 'PMAC_ARCHIVE', 'PCWIN')
      AND hour(read_at) IN (2, 3) AND point_code IN (SELECT point_code FROM measure_points WHERE is_active)
    QUALIFY row_number() OVER (
        PARTITION BY point_code, channel, read_at ORDER BY extracted_at DESC, reading_id DESC, is_survey DESC) = 1
), nights AS (
    SELECT point_code, channel, read_at::DATE AS day, min(flow) AS night_min,
        first(factor ORDER BY flow, read_at) AS factor
    FROM flows WHERE flow >= 0 GROUP BY 1, 2, 3
), alarms AS (
    SELECT *, median(night_min) OVER recent AS baseline FROM nights
    WINDOW recent AS (
        PARTITION BY point_code, channel ORDER BY day
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER recent >= 3 AND night_min - 1.5 * baseline > 1e-9
), starts AS (
    FROM alarms ANTI JOIN (SELECT point_code, channel, day + 1 AS day FROM alarms) USING (point_code, channel, day)
), episodes AS (
    SELECT s.point_code, s.channel, s.day AS start_day, max(a.day) AS end_day, count(*) AS nights, s.baseline,
        max(a.night_min) AS peak_flow, sum(24 * greatest(a.night_min - s.baseline, 0) * s.factor) AS lost_volume
    FROM alarms a ASOF JOIN starts s ON s.point_code = a.point_code AND s.channel = a.channel AND a.day >= s.day
    GROUP BY ALL
)
SELECT *, (
    SELECT min(day) FROM nights n
    WHERE n.point_code = e.point_code AND n.channel = e.channel AND day > end_day AND night_min - 1.5 * baseline <= 1e-9
) AS recovered_day
FROM episodes e
