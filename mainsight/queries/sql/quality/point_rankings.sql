-- Three rankings of the points.
-- Uses: readings_load
WITH scored AS (
    SELECT ranking, point_code, CASE ranking WHEN 'channels' THEN count(DISTINCT channel) ELSE count(*) END AS score,
        count(DISTINCT kind) AS kinds, string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channel_list,
        min(pressure) AS min_pressure, max(pressure) AS max_pressure
    FROM (SELECT *, unnest(['busiest', 'suspect', 'channels']) AS ranking FROM readings_load)
    WHERE ranking <> 'suspect' OR quality = 'SUSPECT'
    GROUP BY 1, 2
)
SELECT ranking, point_code,
    (row_number() OVER (PARTITION BY ranking ORDER BY score DESC, point_code))::INTEGER AS list_position,
    score, kinds, channel_list, min_pressure, max_pressure
FROM scored
WHERE ranking <> 'channels' OR score > 1
QUALIFY list_position <= CASE ranking WHEN 'suspect' THEN 10 ELSE 15 END
