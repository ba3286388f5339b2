-- The distribution of the extracted values per kind and unit.
SELECT kind, coalesce(unit, '') AS unit, count(*) AS value_count, avg(raw_value) AS mean_value,
    stddev_samp(raw_value) AS std_dev, min(raw_value) AS min_value, quantile_cont(raw_value, 0.25) AS q1,
    quantile_cont(raw_value, 0.5) AS median_value, quantile_cont(raw_value, 0.75) AS q3, max(raw_value) AS max_value
FROM sensor_readings
WHERE NOT isnan(raw_value)
GROUP BY 1, 2
