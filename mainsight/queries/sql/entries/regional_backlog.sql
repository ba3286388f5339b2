-- What waits for the region, per province.
-- Uses: placed_batches
SELECT province_code, count(*) AS batches, sum(line_count)::BIGINT AS line_count
FROM placed_batches
WHERE batch_state IN ('valide_dp', 'en_cours_validation_regional')
GROUP BY 1
