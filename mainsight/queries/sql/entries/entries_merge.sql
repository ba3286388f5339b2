-- The lines after the queued forms.
-- Uses: pending_commands
WITH forms AS (
    SELECT action_id, acted_at, unit_id AS centre_id,
        date_trunc('month', try_cast(given ->> 'month' AS DATE))::DATE AS period_month,
        given ->> 'data_type' AS data_type,
        CASE WHEN (given ->> 'submit') IS DISTINCT FROM 'true' THEN 'brouillon'
             WHEN by_administrator THEN 'valide_dp' ELSE 'soumis' END AS line_state,
        json_extract(given, '$.values[*]') AS items
    FROM pending_commands JOIN service_units ON unit_type = 'centre' AND unit_code = (given ->> 'centre')
    WHERE action_code = 'SAISIE' AND user_name IS NOT NULL AND period_month IS NOT NULL
      AND data_type IN ('indicateurs', 'reclamations')
), written AS (
    SELECT centre_id, period_month, data_type, item ->> 'type_code' AS type_code,
        try_cast(item ->> 'value' AS DOUBLE) AS raw_value, line_state, acted_at AS modified_at,
        count(*) OVER line AS writes
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM forms)
    WHERE raw_value > 0 AND type_code IS NOT NULL
    WINDOW line AS (PARTITION BY centre_id, period_month, data_type, type_code)
    QUALIFY (action_id, position) = max((action_id, position)) OVER line
), stored AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY centre_id, period_month, data_type, type_code) AS is_target
    FROM entry_lines JOIN entry_batches USING (batch_id)
)
SELECT centre_id, period_month, data_type, type_code, line_id AS stored_line_id,
    CASE WHEN writes > 0 THEN w.raw_value ELSE s.raw_value END AS raw_value,
    CASE WHEN writes > 0 THEN w.line_state ELSE s.line_state END AS line_state,
    CASE WHEN writes > 0 THEN w.modified_at ELSE s.modified_at END AS modified_at, coalesce(writes, 0) AS writes
FROM stored s
FULL JOIN (SELECT *, true AS is_target FROM written) w USING (centre_id, period_month, data_type, type_code, is_target)
