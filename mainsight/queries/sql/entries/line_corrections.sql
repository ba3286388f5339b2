-- One row per stored correction.
-- Uses: line_decisions
SELECT * EXCLUDE (corrections, correction, position), position::INTEGER AS correction_position, correction.*
FROM (SELECT *, unnest(corrections) AS correction, generate_subscripts(corrections, 1) AS position FROM line_decisions)
