"""DuckDB SQL for the queries in ``tags``."""

from tagloom.plans.dataset_sql import statement, tag_rows

SPLIT_TAGS = """
    SELECT id, coalesce(to_json(string_split(nullif(tags, ''), '|'))::VARCHAR, '[]') AS tags
    FROM questions"""
FLATTEN_TAGS = f"SELECT id, tag_position, tag FROM ({tag_rows('questions')})"
TAG_COUNTS = f"""
    SELECT tag, count(*) AS n_occurrences, count(DISTINCT id) AS n_questions
    FROM ({FLATTEN_TAGS}) GROUP BY tag"""
DISTINCT_TAGS = statement("SELECT DISTINCT tag FROM selected_tags")
TOP_TAGS = statement(
    "SELECT tag, n_occurrences, rank::INT AS rank, label_index FROM top_labels"
)
LABEL_INDEX = statement("SELECT label_index, tag FROM top_labels")
NULL_IF_EMPTY = statement(
    "SELECT id, labelled.tags FROM selected LEFT JOIN labelled USING (id)"
)
DROP_UNTAGGED = statement("SELECT id, tags FROM labelled")

RENAME_COLUMNS = statement("""
    SELECT id, body AS "Body", title AS "Title", labelled.tags AS "Tags"
    FROM extracted JOIN labelled USING (id)""")

KEEP_TOP_TAGS = statement("""
    SELECT id, tags, count(*) - n_kept AS n_dropped
    FROM labelled JOIN selected_tags USING (id) GROUP BY id, tags, n_kept""")

DECODE_LABELS = statement(
    """
    SELECT id, string_agg(tag, '|' ORDER BY tag) AS decoded FROM label_pairs GROUP BY id"""
)

BINARIZE_LABELS = statement("""
    SELECT id, array_to_string([list_contains(own, tag)::INT FOR tag IN every], '') AS flags,
        array_to_string(own, '|') AS decoded
    FROM (SELECT id, list(tag ORDER BY tag) AS own,
            (SELECT list(tag ORDER BY tag) FROM top_labels) AS every
        FROM label_pairs GROUP BY id)""")

LABEL_COVERAGE = statement("""
    SELECT tag, rank, count(id) AS n_added,
        (sum(count(id)) OVER (ORDER BY rank))::BIGINT AS n_covered,
        n_covered / (SELECT count(*) FROM selected) AS share
    FROM ranked_tags LEFT JOIN (
        SELECT id, min(rank) AS rank FROM selected_tags JOIN ranked_tags USING (tag) GROUP BY id
    ) USING (rank)
    GROUP BY tag, rank""")

LABEL_COOCCURRENCE = statement(
    """
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
        count(*) * (SELECT count(*) FROM labelled) / (a.n * b.n) AS lift
    FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n""",
    counted="SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM label_pairs",
)

LABEL_SET_COUNTS = statement("""
    SELECT label_set, n_labels, count(*) AS n_questions, count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT string_agg(tag, '|' ORDER BY tag) AS label_set, count(*)::INT AS n_labels
          FROM label_pairs GROUP BY id)
    GROUP BY label_set, n_labels""")

ROLLING_TOP_TAGS = statement(
    """
    SELECT this.*, earlier.rank AS previous_rank FROM rankings AS this
    LEFT JOIN rankings AS earlier
        ON earlier.tag = this.tag AND earlier.as_of = date_trunc('month', this.as_of)::DATE - 1""",
    month_ends="""
        SELECT last_day(month) AS as_of
        FROM generate_series(DATE '2023-02-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS t(month)""",
    rankings=f"""
        SELECT as_of, tag, count(*) AS n_occurrences,
            (row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, tag))::INT AS rank
        FROM ({FLATTEN_TAGS}) JOIN question_rows USING (id)
        JOIN month_ends ON creation_date::DATE BETWEEN as_of - 600 AND as_of
        WHERE answer_count > 0 AND score > 3 GROUP BY as_of, tag QUALIFY rank <= 50""",
)

LABEL_CHURN = statement(
    """
    SELECT tag,
        CASE WHEN old.label_index IS NULL THEN 'added'
            WHEN new.label_index IS NULL THEN 'dropped' ELSE 'kept' END AS change,
        old.label_index AS old_index, new.label_index AS new_index, coalesce(n, 0) AS n_questions
    FROM deployed_labels AS old FULL JOIN top_labels AS new USING (tag)
    LEFT JOIN (SELECT tag, count(DISTINCT id) AS n FROM selected_tags GROUP BY tag) USING (tag)"""
)
