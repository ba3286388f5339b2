-- Four audits of the stored lists.
-- Uses: area_weights
SELECT 'label_coverage' AS audit, source_code AS subject, count(*) AS members,
    count(*) FILTER (len(channel_labels) > 0) / count(*) AS figure
FROM measure_points WHERE source_code <> 'PCWIN' GROUP BY 2
UNION ALL
SELECT 'group_size', m.group_name, count(DISTINCT point_code), sum(m.coefficient)
FROM (SELECT point_code, unnest(memberships) AS m FROM measure_points) WHERE m.group_name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'zone_areas', zone_code, count(DISTINCT area_code), avg(weight)
FROM area_weights WHERE zone_code IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'shared_area', area_code, count(*), sum(weight) FROM area_weights GROUP BY 2 HAVING count(*) > 1
