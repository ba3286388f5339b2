-- What the leak and fault reports say of each active point.
-- Uses: night_flow, min_flow_trend, flatline_periods, flow_counter_agreement
SELECT point_code, point_name,
    (SELECT count(DISTINCT reading_day) FROM night_flow WHERE point_code = p.point_code AND is_alarm) AS alarm_nights,
    (SELECT max(reading_day) FROM night_flow WHERE point_code = p.point_code AND is_alarm) AS last_alarm_day,
    (SELECT max(slope) FROM min_flow_trend WHERE point_code = p.point_code) AS max_slope,
    (SELECT count(*) FROM flatline_periods WHERE point_code = p.point_code) AS flat_runs,
    EXISTS (FROM flatline_periods WHERE point_code = p.point_code AND is_ongoing) AS is_flat_now,
    (SELECT count(DISTINCT reading_day) FROM flow_counter_agreement WHERE point_code = p.point_code AND disagrees)
        AS disagreeing_days
FROM measure_points p
WHERE is_active
