"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH normalized AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY content)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, source, text, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)
), boilerplate AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), kept AS (
    SELECT row, string_agg(line, chr(10) ORDER BY position) AS text, count(*) AS n
    FROM lines ANTI JOIN boilerplate USING (bare)
    GROUP BY row
)
SELECT doc_id,
       CASE WHEN split.text IS NOT NULL THEN coalesce(kept.text, '') END AS text,
       coalesce(len(parts), 0)::INTEGER AS n_lines,
       (coalesce(len(parts), 0) - coalesce(n, 0))::INTEGER AS n_removed
FROM split LEFT JOIN kept USING (row)
"""
