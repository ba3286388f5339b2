-- Each point's figures for the week before 1 April 2026.
-- Uses: readings_load
SELECT point_code, avg(flow) AS mean_flow, min(flow) AS min_flow, max(flow) AS max_flow,
    avg(pressure) AS mean_pressure, min(pressure) AS min_pressure, max(pressure) AS max_pressure,
    count(*) AS readings, count(*) FILTER (quality = 'GOOD') AS good, count(*) FILTER (quality = 'SUSPECT') AS suspect,
    100 * good / readings AS good_pct
FROM readings_load
WHERE read_at >= '2026-03-25'
GROUP BY point_code
