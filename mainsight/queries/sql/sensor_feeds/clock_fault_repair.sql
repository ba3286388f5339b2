-- Every allowed shift of each extraction's faulty rows, tried against all sound times of their series.
WITH pooled AS (
    SELECT 'sensor_readings' AS source_table, *, [point_code, kind, channel] AS series FROM sensor_readings
    UNION ALL
    SELECT 'survey_readings', *, [point_code, kind, channel] FROM survey_readings
), faulty AS (FROM pooled WHERE read_at < '2020-01-01'),
sound AS (SELECT DISTINCT series, epoch_us(read_at) AS moment FROM pooled WHERE read_at >= '2020-01-01'),
spacings AS (
    SELECT DISTINCT ON (series) series, gap
    FROM (SELECT series, moment - lag(moment) OVER (PARTITION BY series ORDER BY moment) AS gap FROM sound)
    WHERE gap IS NOT NULL GROUP BY series, gap ORDER BY count(*) DESC, gap
), allowed AS (
    SELECT series, extracted_at, (floor(epoch(extracted_at - last_at) / 86400) - days_late)::INTEGER AS shift_days
    FROM (SELECT series, extracted_at, max(read_at) AS last_at FROM faulty GROUP BY ALL), range(31) AS late (days_late)
), blocked AS (
    SELECT series, extracted_at, shift_days
    FROM allowed JOIN faulty USING (series, extracted_at) JOIN sound USING (series) LEFT JOIN spacings USING (series)
    WHERE 2 * abs(epoch_us(read_at) + shift_days * 86400000000 - moment) < coalesce(gap, 1)
), shifts AS (
    SELECT series, extracted_at, max(shift_days) AS shift_days FROM (FROM allowed EXCEPT FROM blocked) GROUP BY ALL
)
SELECT source_table, reading_id, point_code, kind, channel, read_at, extracted_at,
    CASE WHEN NOT isnan(raw_value) THEN raw_value END AS raw_value, gap / 1e6 AS spacing_seconds, shift_days,
    read_at + to_days(shift_days) AS repaired_at
FROM faulty LEFT JOIN spacings USING (series) LEFT JOIN shifts USING (series, extracted_at)
