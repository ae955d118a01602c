"""DuckDB SQL for the queries in ``staging``."""

from tagloom.plans.dataset_sql import EXTRACT_COLUMNS, statement

_IS_INPUT_FILE = "file_name LIKE 'query-result%.csv'"
_COLUMN_NAMES = str(EXTRACT_COLUMNS.split(", "))

# A line starts a record if an even number of quotes precedes it.
_CSV_CTES = {
    "file_lines": f"""
        SELECT file_name, unnest(items) AS line, generate_subscripts(items, 1) AS place
        FROM (SELECT file_name, string_split(file_text, chr(10)) AS items
              FROM extract_files WHERE {_IS_INPUT_FILE})""",
    "file_records": r"""
        SELECT file_name, number,
            regexp_replace(string_agg(line, chr(10) ORDER BY place), '\r$', '') AS record,
            sum(quotes) & 1 = 1 AS is_open
        FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY file_name ORDER BY place) AS number
            FROM (SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
                (sum(quotes) OVER (PARTITION BY file_name ORDER BY place) - quotes) & 1 = 0 AS starts
                FROM file_lines))
        GROUP BY file_name, number HAVING record <> ''""",
    "file_fields": """
        SELECT file_name, is_open,
            [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields,
            number
        FROM file_records""",
    "with_header": """
        SELECT *, first(fields) OVER in_file AS header FROM file_fields
        WINDOW in_file AS (PARTITION BY file_name ORDER BY number)
        QUALIFY row_number() OVER in_file > 1""",
    "typed_records": f"""
        SELECT file_name, try_cast(value[1] AS BIGINT) AS id, value[2] AS body,
            try_cast(value[3] AS BIGINT) AS answer_count,
            try_cast(value[4] AS TIMESTAMP) AS creation_date, value[5] AS tags,
            try_cast(value[6] AS BIGINT) AS score, value[7] AS title,
            number, NOT is_open AND len(fields) = len(header) AS is_whole,
            id IS NOT NULL AND is_whole AS is_good
        FROM (SELECT *, [fields[list_position(header, name)] FOR name IN {_COLUMN_NAMES}] AS value
              FROM with_header)""",
}

CSV_ROUND_TRIP = statement(f"SELECT {EXTRACT_COLUMNS} FROM question_rows")
WRITE_CSV = statement("""
    SELECT * REPLACE (nullif(body, '') AS body, nullif(tags, '') AS tags, nullif(title, '') AS title)
    FROM selected""")
SCAN_MATCHING_FILES = f"SELECT file_name, strlen(file_text) AS n_bytes FROM extract_files WHERE {_IS_INPUT_FILE}"
UNION_PARTS = statement(
    f"SELECT {EXTRACT_COLUMNS} FROM typed_records WHERE is_good", **_CSV_CTES
)
READ_EXTRACT_FILES = statement(
    f"SELECT file_name, {EXTRACT_COLUMNS} FROM typed_records WHERE is_good", **_CSV_CTES
)
IMPORT_KEYLESS_EXTRACT = statement(
    """
    SELECT row_number() OVER (ORDER BY file_name, number) - 1 AS id, file_name AS source_file,
        body, answer_count, creation_date, tags, score, title
    FROM typed_records WHERE is_whole""",
    **_CSV_CTES,
)

AUDIT_EXTRACT_FILES = statement(
    f"""
    SELECT file_name, true AS is_read,
        count(*) FILTER (is_good) AS n_good,
        count(*) FILTER (NOT is_good) AS n_bad,
        count(*) FILTER (is_good AND n_with_id > 1) AS n_repeated,
        array_to_string(
            [name FOR name IN {_COLUMN_NAMES} IF list_position(header, name) IS NULL], ',') AS missing_columns
    FROM (SELECT file_name FROM extract_files WHERE {_IS_INPUT_FILE})
    LEFT JOIN (SELECT file_name, arg_min(fields, number) AS header FROM file_fields GROUP BY 1)
        USING (file_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY id, is_good) AS n_with_id FROM typed_records)
        USING (file_name)
    GROUP BY file_name, header
    UNION ALL
    SELECT file_name, false, NULL, NULL, NULL, NULL FROM extract_files WHERE NOT {_IS_INPUT_FILE}""",
    **_CSV_CTES,
)
