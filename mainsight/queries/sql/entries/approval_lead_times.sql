-- The days from submission to each line's first later decision of each stage.
-- Uses: placed_batches, line_decisions
WITH waits AS (
    SELECT province_code, period_month, s.stage, l.line_id, min(epoch(decided_at - submitted_at)) / 86400 AS waited
    FROM entry_lines l
    JOIN placed_batches b USING (batch_id)
    CROSS JOIN (VALUES ('dp'), ('regional')) s (stage)
    LEFT JOIN line_decisions d ON d.line_id = l.line_id AND d.stage = s.stage AND decided_at >= submitted_at
    WHERE submitted_at IS NOT NULL AND province_code IN (SELECT code FROM code_lists WHERE list_name = 'province')
    GROUP BY 1, 2, 3, 4
)
SELECT province_code, period_month, stage, count(waited) AS decided, count(*) - count(waited) AS undecided,
    avg(waited) AS mean_days, median(waited) AS median_days, quantile_cont(waited, 0.9) AS p90_days,
    max(waited) AS max_days
FROM waits
GROUP BY 1, 2, 3
