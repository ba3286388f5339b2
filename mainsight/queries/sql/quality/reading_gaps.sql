-- The consecutive readings of a channel that have whole days between them.
-- Uses: readings_load
SELECT point_code, kind, channel,
    lag(read_at) OVER (PARTITION BY point_code, kind, channel ORDER BY read_at) AS silent_after, read_at AS resumed_at,
    CASE WHEN year(silent_after) >= 2010 THEN (resumed_at::DATE - silent_after::DATE - 1)::INTEGER END AS silent_days,
    year(silent_after) < 2010 AS is_clock_fault
FROM readings_load
QUALIFY resumed_at::DATE - silent_after::DATE > 1
