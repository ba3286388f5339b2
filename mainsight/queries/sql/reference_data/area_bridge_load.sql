-- The weights of areas in zones after the allocation sheet. Shares are counted in whole units, to divide exactly.
-- Uses: sheet_records, zone_spellings, area_weights
WITH records AS (
    SELECT cells['loc_sec'].text AS area_code, zone_code, sheet_order,
        coalesce(nullif(regexp_extract(
            replace(regexp_replace(cells['Pourcentage'].text, '[% \xA0\x{202F}]', '', 'g'), ',', '.'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), ''), '1') AS written,
        CASE WHEN written::DOUBLE > 1 THEN 100 ELSE 1 END AS whole,
        replace(written::DECIMAL(30, 18)::VARCHAR, '.', '')::HUGEINT * (100 // whole) AS units
    FROM sheet_records JOIN zone_spellings ON spelling = cells['NOM_ETAGE'].squeezed
    WHERE feed = 'allocation' AND area_code IS NOT NULL
), totalled AS (
    SELECT *, nullif(sum(units) OVER (PARTITION BY area_code), 0) AS total FROM records
), candidates AS (
    SELECT area_code, zone_code, written::DOUBLE / whole AS share, -sheet_order AS position,
        (sign(units) * sign(total) * ((abs(units) * 100000 // abs(total) + 5) // 10) / 10000)::DECIMAL(6, 4) AS weight
    FROM totalled
    UNION ALL
    SELECT area_code, zone_code, NULL, position, weight FROM area_weights
), stored AS (
    SELECT unit_code AS area_code, unit_id AS area_id FROM service_units WHERE unit_type = 'area'
), ids AS (
    SELECT * FROM stored
    UNION
    SELECT area_code, (SELECT max(unit_id) FROM service_units) + dense_rank() OVER (ORDER BY area_code)
    FROM records ANTI JOIN stored USING (area_code)
)
SELECT DISTINCT ON (area_code, zone_code) area_code, zone_code, area_id, share, weight
FROM candidates JOIN ids USING (area_code)
ORDER BY position
