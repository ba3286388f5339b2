-- What each logger file measures.
-- Uses: logger_headers
WITH split AS (
    SELECT *, list_transform(string_split(header, ','), lambda field:
        trim(regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '"')) AS fields
    FROM logger_headers
), worded AS (
    SELECT *,
        lower(regexp_replace(fields[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS label,
        coalesce(fields[3], 'm3') AS written_unit,
        CASE WHEN regexp_matches(label, 'press|aval|amont|inlet|outlet') THEN 'PRESSION'
             WHEN regexp_matches(label, 'debit|débit|flow|deb |entree|entrée|ent |sor|st ') THEN 'DEBIT'
             WHEN regexp_matches(label, 'index|compteur') THEN 'INDEX'
             WHEN contains(label, 'vol') THEN 'VOLUME' END AS worded_kind
    FROM split
)
SELECT file_path,
    CASE WHEN is_counter THEN 'INDEX'
         WHEN worded_kind IS NOT NULL THEN worded_kind
         WHEN lower(written_unit) IN ('m', 'bar', 'mbar') THEN 'PRESSION'
         WHEN lower(written_unit) IN ('cum/hr', 'm3/hr', 'm3/h', 'l/s', 'cuft/hr', 'ft3/hr') THEN 'DEBIT'
         WHEN lower(written_unit) IN ('m3', 'cum') THEN 'INDEX'
         ELSE 'AUTRE' END AS kind,
    kind || '_' || channel_no AS channel,
    CASE WHEN is_counter THEN 'm3'
         WHEN written_unit <> '' OR worded_kind IS NULL THEN written_unit
         WHEN worded_kind = 'PRESSION' THEN 'm'
         WHEN worded_kind = 'DEBIT' THEN 'm3/hr'
         ELSE 'm3' END AS unit,
    NOT is_counter AND regexp_matches(label, 'amont|inlet|entree|entrée|ent |in ') AS is_upstream,
    NOT is_counter AND regexp_matches(label, 'aval|outlet|sortie|sor |st |out ') AS is_downstream
FROM worded
