-- The batches that the queued deletions leave.
-- Uses: pending_commands
WITH batches AS (
    SELECT batch_id, EXISTS (
        SELECT 1 FROM pending_commands c WHERE action_code = 'SUPPRESSION' AND c.batch_id = b.batch_id) AS was_refused
    FROM entry_batches b
)
SELECT batch_id, count(line_id) AS line_count, coalesce(sum(len(decisions)), 0)::BIGINT AS decision_count, was_refused
FROM batches LEFT JOIN entry_lines USING (batch_id)
GROUP BY batch_id, was_refused
HAVING NOT was_refused OR count(line_id) FILTER (line_state IS DISTINCT FROM 'brouillon') > 0
