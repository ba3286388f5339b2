"""Brute-force DuckDB SQL reference implementations of corpus queries, used as test oracles."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, one || ' ' || other AS shingle
    FROM (SELECT doc_id, unnest(words[:-2]) AS one, unnest(words[2:]) AS other FROM worded WHERE len(words) > 1)
    UNION ALL
    SELECT doc_id, words[1] FROM worded WHERE len(words) = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step::INTEGER AS step,
        filter_order[step] AS own
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, contains(failed, own) AS fails, translate(failed, filter_order[:step - 1], '') != failed AS is_gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, own,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (failed = own) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM outcomes
    GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM counted
"""

# Covers only the columns of the license query that are derived from phrase matches alone.
LICENSE_PHRASES = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN one = 'cc' AND two = 'by' THEN 'cc-by'
        WHEN one = 'general' AND two = 'public' AND three = 'license' THEN 'gpl'
        WHEN one = 'all' AND two = 'rights' AND three = 'reserved' THEN 'reserved'
    END AS label
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place,
            unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM worded
    )
    WHERE label IS NOT NULL
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
