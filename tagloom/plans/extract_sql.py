"""DuckDB reference SQL for the queries in ``extract``."""

from tagloom.plans.dataset_sql import (
    EXTRACT_COLUMNS,
    WHITE_SPACE,
    is_selected,
    statement,
)

SCAN_QUESTIONS = statement("SELECT * FROM question_rows")
PROJECT_QUESTIONS = statement(f"SELECT {EXTRACT_COLUMNS} FROM question_rows")
FILTER_ANSWERED = PROJECT_QUESTIONS + " WHERE answer_count > 0"
FILTER_RECENT = PROJECT_QUESTIONS + " WHERE creation_date >= DATE '2024-01-31' - 600"
FILTER_SCORE = PROJECT_QUESTIONS + " WHERE score > 3"
EXTRACT_QUESTIONS = statement("SELECT * FROM extracted")

RECENCY_CUTOFF = statement(
    """
    SELECT id, creation_date::DATE AS as_of, (as_of - 600)::TIMESTAMP AS cutoff FROM question_rows"""
)

EXTRACT_FUNNEL = statement(f"""
    SELECT date_trunc('month', creation_date)::DATE AS month,
        count(*) AS n_questions,
        count(*) FILTER (answer_count > 0) AS n_answered,
        count(*) FILTER (creation_date >= TIMESTAMP '2022-06-10') AS n_recent,
        count(*) FILTER (score > 3) AS n_well_scored,
        count(*) FILTER ({is_selected()}) AS n_selected
    FROM question_rows GROUP BY 1""")

VALIDATE_QUESTIONS = statement(
    f"""
    SELECT id, 'null_title' AS problem FROM selected WHERE title IS NULL
    UNION SELECT id, 'null_body' FROM selected WHERE body IS NULL
    UNION SELECT id, 'blank_title' FROM extracted WHERE regexp_full_match(title, '[{WHITE_SPACE}]*')
    UNION SELECT id, 'blank_body' FROM extracted WHERE regexp_full_match(body, '[{WHITE_SPACE}]*')
    UNION SELECT id, 'no_tags' FROM selected WHERE tags IS NULL OR tags = ''
    UNION SELECT id, 'repeated_tag' FROM selected_tags GROUP BY id, tag HAVING count(*) > 1
    UNION SELECT id, 'odd_tag' FROM selected_tags WHERE tag = '' OR tag LIKE ' %' OR tag LIKE '% '"""
)
