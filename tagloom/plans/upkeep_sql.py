"""DuckDB SQL for the queries in ``upkeep``: each fully recomputes an incrementally maintained result."""

from tagloom.plans.dataset_sql import statement, title_and_body

MERGE_QUESTION_UPDATES = statement("SELECT * EXCLUDE (update_id) FROM merged")

INCREMENTAL_EXTRACT = statement("""
    SELECT coalesce(old.id, new.id) AS id,
        CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed'
            WHEN old IS DISTINCT FROM new THEN 'changed' ELSE 'kept' END AS change,
        new.* EXCLUDE (id)
    FROM extracted AS old FULL JOIN extracted_later AS new ON old.id = new.id""")

INCREMENTAL_TERM_STATS = statement(
    """
    SELECT term,
        coalesce(sum(n) FILTER (doc[2] = 0), 0)::BIGINT AS old_occurrences,
        count(*) FILTER (doc[2] = 0) AS old_doc_freq,
        coalesce(sum(n) FILTER (doc[2] = 1), 0)::BIGINT AS new_occurrences,
        count(*) FILTER (doc[2] = 1) AS new_doc_freq
    FROM term_rows GROUP BY term""",
    texts=title_and_body("""(
        SELECT [id, 0] AS id, title, body FROM extracted
        UNION ALL SELECT [id, 1], title, body FROM extracted_later)"""),
)
