"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)
),
boilerplate AS (
    SELECT l.source, trimmed FROM lines l
    JOIN (SELECT source, count(*) AS pages FROM documents GROUP BY source) s ON l.source IS NOT DISTINCT FROM s.source
    WHERE trimmed <> ''
    GROUP BY l.source, trimmed, pages
    HAVING count(DISTINCT doc_id) >= 3 AND 100 * count(DISTINCT doc_id) > pages
)
SELECT d.doc_id, d.source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (b.trimmed IS NULL), '') END AS text,
    count(line) AS n_lines, count(b.trimmed) AS n_removed
FROM documents d
LEFT JOIN lines l USING (doc_id)
LEFT JOIN boilerplate b ON b.source IS NOT DISTINCT FROM d.source AND b.trimmed = l.trimmed
GROUP BY d.doc_id, d.source
"""

RESPONSES_AND_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, greatest(len(w) - 1, 2))])
            AS shingle
        FROM words WHERE len(w) > 0
    )
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""
