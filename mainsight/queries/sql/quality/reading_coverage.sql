-- What the reading table holds.
-- Uses: readings_load
SELECT coalesce(r.source_code, 'ALL') AS source_code, coalesce(r.kind, 'ALL') AS kind,
    coalesce(r.quality, 'ALL') AS quality, count(*) AS readings,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM readings_load) AS share_pct,
    count(DISTINCT point_code) AS points, count(DISTINCT read_at::DATE) AS days,
    min(read_at) AS first_at, max(read_at) AS last_at, count(flow) AS flows, count(pressure) AS pressures,
    count(upstream_pressure) AS upstream_pressures, count(downstream_pressure) AS downstream_pressures,
    count(counter) AS counters, count(volume) AS volumes
FROM readings_load r
GROUP BY GROUPING SETS ((r.source_code, r.kind, r.quality), ())
