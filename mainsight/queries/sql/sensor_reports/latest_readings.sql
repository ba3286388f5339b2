-- The newest reading of each point and measure.
-- Uses: readings_load
WITH newest AS (
    SELECT point_code, kind, read_at, quality,
        coalesce(flow, pressure, upstream_pressure, downstream_pressure, counter, volume) AS value
    FROM readings_load WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY point_code, kind ORDER BY read_at DESC, channel DESC) = 1
)
SELECT point_code, f.value AS last_flow, f.read_at AS flow_at, f.quality AS flow_quality,
    p.value AS last_pressure, p.read_at AS pressure_at, p.quality AS pressure_quality,
    c.value AS last_counter, c.read_at AS counter_at, c.quality AS counter_quality,
    v.value AS last_volume, v.read_at AS volume_at
FROM (SELECT DISTINCT point_code FROM newest)
LEFT JOIN (SELECT * FROM newest WHERE kind = 'DEBIT') f USING (point_code)
LEFT JOIN (SELECT * FROM newest WHERE kind = 'PRESSION') p USING (point_code)
LEFT JOIN (SELECT * FROM newest WHERE kind = 'INDEX') c USING (point_code)
LEFT JOIN (SELECT * FROM newest WHERE kind = 'VOLUME') v USING (point_code)
