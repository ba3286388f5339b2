-- One row per stored decision.
SELECT line_id, batch_id, type_code, position::INTEGER AS decision_position, decision.*
FROM (SELECT *, unnest(decisions) AS decision, generate_subscripts(decisions, 1) AS position FROM entry_lines)
