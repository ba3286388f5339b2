-- The sectors by their monthly night flow per kilometre.
-- Uses: night_flow, readings_load, sheet_records, sector_lengths_update, sector_spellings
WITH listed AS (
    SELECT DISTINCT ON (point_code)
        printf('%04d', trunc(cells['Id PMAC'].number)::BIGINT) AS point_code,
        nullif(cells['Secteur'].folded, '') AS spelling
    FROM sheet_records
    WHERE feed = 'points' AND point_code IS NOT NULL AND cells['Point de mesure'].text IS NOT NULL ORDER BY sheet_order
), means AS (
    SELECT n.point_code, n.channel, date_trunc('month', reading_day)::DATE AS period_month,
        avg(night_min * CASE lower(trim(unit)) WHEN 'l/s' THEN 3.6 WHEN 'cuft/hr' THEN 0.028316846592
            WHEN 'ft3/hr' THEN 0.028316846592 ELSE 1 END) AS mean_flow
    FROM night_flow n
    JOIN readings_load r
        ON r.point_code = n.point_code AND r.channel = n.channel AND read_at = min_at AND kind = 'DEBIT'
    GROUP BY ALL
)
SELECT sector_code, period_month, count(DISTINCT point_code) AS points, count(*) AS channels,
    sum(mean_flow) AS total_flow, length_km,
    CASE WHEN length_km > 0 THEN total_flow * 24 / length_km END AS night_index,
    CASE WHEN length_km > 0
         THEN row_number() OVER (PARTITION BY period_month ORDER BY night_index DESC, sector_code)
    END::INTEGER AS priority
FROM means
JOIN listed USING (point_code)
JOIN (SELECT spelling, arg_min(sector_code, unit_id) AS sector_code FROM sector_spellings GROUP BY 1) USING (spelling)
JOIN sector_lengths_update USING (sector_code)
WHERE is_active
GROUP BY sector_code, period_month, length_km
