-- The channel labels after the label list.
-- Uses: sheet_records
WITH records AS (
    SELECT regexp_extract(cells['KeyCanal'].text, '(?s)^([^|]*?)[\s\pZ]*\|[\s\pZ]*(.*)$', ['point', 'channel']) AS key,
        cells['CanalLabel'].text AS label, sheet_order
    FROM sheet_records WHERE feed = 'labels' AND contains(cells['KeyCanal'].text, '|') AND label IS NOT NULL
), listed AS (
    SELECT key.point AS point_code, key.channel AS channel, first(label ORDER BY sheet_order) AS label
    FROM records GROUP BY 1, 2
), stored AS (
    SELECT point_code, entry.channel AS channel, first(entry.display_label ORDER BY position) AS label,
        true AS is_stored
    FROM (SELECT point_code, unnest(channel_labels) AS entry, generate_subscripts(channel_labels, 1) AS position
          FROM measure_points)
    GROUP BY 1, 2
)
SELECT point_code, channel, split_part(channel, '_', 1) AS kind,
    CASE WHEN contains(channel, '_') THEN substr(channel, strpos(channel, '_') + 1) END AS channel_no,
    coalesce(listed.label, stored.label) AS display_label,
    CASE WHEN listed.label IS NULL THEN 'kept' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS change_type
FROM stored FULL JOIN listed USING (point_code, channel)
