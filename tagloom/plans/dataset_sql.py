"""Shared CTEs and SQL helpers for the DuckDB reference queries.

The SQL computes each result as simply as possible, using joins over long-format tables, to give
an independent check of the Spark plans. The library itself never runs it.
"""

from __future__ import annotations

import re
from html.entities import html5

WHITE_SPACE = r"\s\x0b\pZ\x1c-\x1f\x85"
PUNCTUATION = r"[!-,./:-@\[-`{-~]"
EXTRACT_COLUMNS = "id, body, answer_count, creation_date, tags, score, title"

_ENTITY_NAMES = sorted(html5, key=len, reverse=True)
_ENTITY_CODES = "|".join(
    " ".join(str(ord(c)) for c in html5[name]) for name in _ENTITY_NAMES
)
_MARKUP_PATTERN = (
    r"(?s)<!--.*?-->|(?i:<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>)"
    r"""|<[/!?]?[A-Za-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>"""
)
_SYMBOLS = r"""()\[\]{}"''`‘’“”«»;!%|©®…–—"""


def plain_text(html: str) -> str:
    entity_names = "|".join(_ENTITY_NAMES)
    segments = f"""regexp_extract_all(regexp_replace({html}, '{_MARKUP_PATTERN}', '', 'g'),
        '[^&]+|&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&(?:{entity_names})|&')"""
    code_points = f"string_split('{_ENTITY_CODES}', '|')[list_position(string_split('{entity_names}', '|'), p[2:])]"
    decoded = f"""list_transform({segments}, lambda p: CASE
        WHEN p = '&' OR p NOT LIKE '&%' THEN p
        WHEN p LIKE '&#%' THEN chr(('0' || lower(trim(p, '&#;')))::INT)
        ELSE array_to_string([chr(code::INT) FOR code IN string_split({code_points}, ' ')], '') END)"""
    return f"CASE WHEN {html} IS NOT NULL THEN array_to_string({decoded}, '') END"


def without_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '{PUNCTUATION}', '', 'g')"


def tokens(text: str) -> str:
    normalized = f"regexp_replace({text}, '[{WHITE_SPACE}]+', ' ', 'g')"
    question_marks_split = rf"regexp_replace({normalized}, '\?( |$)', ' ? ', 'g')"
    final_period_split = (
        rf"regexp_replace({question_marks_split}, '(^|[^.])\. *$', '\1 .')"
    )
    segments = rf"regexp_extract_all({final_period_split}, '[a-z ]+|--+|\.\.+|,,+|,[0-9]|://|.')"
    padded = rf"""list_transform({segments}, lambda atom: CASE
        WHEN regexp_full_match(atom, '--+|\.\.+|,+|[:{_SYMBOLS}]') THEN ' ' || atom || ' '
        WHEN regexp_full_match(atom, '\p{{Sc}}') THEN atom || ' ' ELSE atom END)"""
    return f"regexp_extract_all(array_to_string({padded}, ''), '[^ ]+')"


def is_selected(start_date: str = "2022-06-10") -> str:
    return (
        f"answer_count > 0 AND score > 3 AND creation_date >= TIMESTAMP '{start_date}'"
    )


def cleaned(questions_table: str) -> str:
    """Return SQL that selects all rows of a questions table with the title and body cleaned."""
    cleaned_texts = f"list_transform([title, body], lambda html: {without_punctuation(plain_text('html'))})"
    return f"""SELECT * EXCLUDE (texts) REPLACE (texts[1] AS title, texts[2] AS body)
        FROM (SELECT *, {cleaned_texts} AS texts FROM {questions_table})"""


def tag_rows(questions_table: str) -> str:
    return f"""SELECT id, unnest(string_split(tags, '|')) AS tag,
        (generate_subscripts(string_split(tags, '|'), 1) - 1)::INT AS tag_position
        FROM {questions_table} WHERE tags <> ''"""


def title_and_body(questions_table: str) -> str:
    """Return the ``texts`` CTE query for a table of cleaned questions."""
    return f"SELECT id AS doc, unnest([1, 2]) AS part, unnest([title, body]) AS text FROM {questions_table}"


# Each CTE may reference earlier ones. The text pipeline starts at ``texts (doc, part, text)``, which
# a statement can override, and derives tokens, lemmas, words, terms, vectors and margins in turn.
_CTES = {
    "question_rows": """
        SELECT * REPLACE (make_timestamp(epoch_us(creation_date)) AS creation_date) FROM questions""",
    "winners": """
        SELECT * REPLACE (make_timestamp(epoch_us(creation_date)) AS creation_date)
        FROM question_updates
        QUALIFY row_number() OVER (
            PARTITION BY question_id ORDER BY updated_at DESC, update_id DESC) = 1""",
    "merged": """
        SELECT id, title, body, tags, answer_count, score, creation_date, NULL::BIGINT AS update_id
        FROM question_rows WHERE id NOT IN (SELECT question_id FROM winners)
        UNION ALL
        SELECT question_id, title, body, tags, answer_count, score, creation_date, update_id
        FROM winners WHERE NOT is_deleted""",
    "selected": f"SELECT {EXTRACT_COLUMNS} FROM question_rows WHERE {is_selected()}",
    "selected_later": f"SELECT {EXTRACT_COLUMNS} FROM merged WHERE {is_selected('2022-07-09')}",
    "extracted": cleaned("selected"),
    "extracted_later": cleaned("selected_later"),
    "all_cleaned": cleaned("question_rows"),
    "merged_cleaned": cleaned("merged"),
    "selected_tags": tag_rows("selected"),
    "ranked_tags": """
        SELECT tag, count(*) AS n_occurrences, row_number() OVER (ORDER BY count(*) DESC, tag) AS rank
        FROM selected_tags GROUP BY tag""",
    "top_labels": """
        SELECT *, row_number() OVER (ORDER BY tag) - 1 AS label_index
        FROM ranked_tags WHERE rank <= 50""",
    "label_pairs": "SELECT DISTINCT id, tag FROM selected_tags JOIN top_labels USING (tag)",
    "labelled": """
        SELECT id, string_agg(tag, '|' ORDER BY tag_position) AS tags, count(*) AS n_kept
        FROM selected_tags JOIN top_labels USING (tag) GROUP BY id""",
    "example_rows": "SELECT * FROM extracted SEMI JOIN labelled USING (id)",
    "parsed": """
        SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at,
            CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(body, '$.question') = 'VARCHAR' THEN 'ok'
                ELSE 'no_question' END AS status,
            CASE WHEN status = 'ok' THEN json_extract_string(body, '$.question') END AS question
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
              FROM tag_requests)""",
    "versions": """
        SELECT model_version, row_number() OVER (ORDER BY model_version DESC) AS age FROM (
            SELECT model_version FROM model_vocabulary
            INTERSECT SELECT model_version FROM model_labels
            INTERSECT SELECT model_version FROM model_weights)""",
    "deployed": "SELECT model_version FROM versions WHERE age = 1",
    "deployed_labels": "SELECT * FROM model_labels JOIN deployed USING (model_version)",
    "deployed_terms": "SELECT * FROM model_vocabulary JOIN deployed USING (model_version)",
    "scoring_versions": "SELECT * FROM deployed",
    "texts": "SELECT request_id AS doc, 1 AS part, question AS text FROM parsed WHERE status = 'ok'",
    "docs": "SELECT DISTINCT doc FROM texts",
    "token_rows": f"""
        SELECT doc, part, unnest(items) AS token, generate_subscripts(items, 1) AS place
        FROM (SELECT doc, part, {tokens("lower(text)")} AS items FROM texts)""",
    "suffix_rules": """
        SELECT * FROM (VALUES ('s', ''), ('ies', 'y'), ('es', 'e'), ('es', ''), ('ed', 'e'),
            ('ed', ''), ('ing', 'e'), ('ing', '')) AS rule(ending, replacement)""",
    "regular_forms": """
        SELECT DISTINCT token, token AS form, 0 AS depth FROM token_rows
        UNION
        SELECT token, left(form, length(form) - length(ending)) || replacement, depth + 1
        FROM regular_forms JOIN suffix_rules ON ends_with(form, ending)
        WHERE token NOT IN (SELECT form FROM irregular_verbs)""",
    "token_lemmas": """
        SELECT token, coalesce(first(lemma ORDER BY greatest(depth, 1), length(lemma), lemma)
            FILTER (lemma IS NOT NULL), token) AS lemma
        FROM (SELECT * FROM regular_forms UNION ALL SELECT form, lemma, 1 FROM irregular_verbs)
        LEFT JOIN verbs ON form = lemma GROUP BY token""",
    "lemma_rows": """
        SELECT *, lemma IN (SELECT word FROM stop_words) AS is_stop
        FROM token_rows JOIN token_lemmas USING (token)""",
    "word_rows": f"""
        SELECT * FROM lemma_rows WHERE NOT is_stop AND NOT regexp_matches(token, '^{PUNCTUATION}')""",
    "normalized": """
        SELECT doc, string_agg(words, ' ' ORDER BY part) AS text, sum(n)::BIGINT AS n_tokens FROM (
            SELECT doc, part, coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS words,
                count(lemma) AS n
            FROM (SELECT doc, part FROM texts) LEFT JOIN word_rows USING (doc, part) GROUP BY ALL)
        GROUP BY doc""",
    "term_rows": """
        SELECT doc, lemma AS term, count(*) AS n FROM word_rows WHERE length(lemma) > 1 GROUP BY ALL""",
    "corpus_terms": """
        SELECT term, sum(n)::BIGINT AS n_occurrences, count(*) AS doc_freq,
            ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
        FROM term_rows GROUP BY term""",
    "eligible_terms": "SELECT * FROM corpus_terms",
    "fitted_terms": """
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, * EXCLUDE (term)
        FROM (SELECT * FROM eligible_terms ORDER BY n_occurrences DESC, term LIMIT 1000)""",
    "fitted_vectors": """
        SELECT doc, term_index, term,
            n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc)) AS weight
        FROM term_rows JOIN fitted_terms USING (term)""",
    "stored_vectors": """
        SELECT model_version, doc, term_index, term, n,
            n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY model_version, doc)) AS weight
        FROM term_rows JOIN model_vocabulary USING (term) JOIN scoring_versions USING (model_version)""",
    "contributions": """
        SELECT model_version, doc, label_index, term, weight * label_weight AS contribution
        FROM stored_vectors JOIN (
            SELECT model_version, label_index, unnest(weights) AS label_weight,
                generate_subscripts(weights, 1) - 1 AS term_index
            FROM model_weights) USING (model_version, term_index)""",
    "margins": """
        SELECT model_version, doc, label_index, tag, intercept + coalesce(total, 0) AS margin,
            1 / (1 + exp(-margin)) AS probability, margin > 0 AS predicted
        FROM (SELECT *, unnest((SELECT list(doc) FROM docs)) AS doc
              FROM model_labels JOIN scoring_versions USING (model_version))
        LEFT JOIN (SELECT model_version, doc, label_index, sum(contribution) AS total
                   FROM contributions GROUP BY ALL) USING (model_version, doc, label_index)""",
    "answered": """
        SELECT model_version, doc, max(probability) AS top_probability,
            coalesce(list(tag ORDER BY tag) FILTER (predicted), []) AS tag_list,
            coalesce(string_agg(tag, '|' ORDER BY tag) FILTER (predicted), '') AS tags
        FROM margins GROUP BY model_version, doc""",
    "outcomes": f"""
        SELECT margins.*, own.id IS NOT NULL AS actual FROM margins
        LEFT JOIN (SELECT DISTINCT id, tag FROM ({tag_rows("question_rows")})) AS own
            ON own.id = doc AND own.tag = margins.tag""",
}

EXAMPLE_TEXTS = title_and_body("example_rows")
EXTRACT_TEXTS = title_and_body("extracted")
ALL_TEXTS = title_and_body("all_cleaned")


def statement(select: str, **steps: str) -> str:
    """Prepend the CTEs that ``select`` depends on. Keyword arguments override or add CTEs."""
    required_ctes = []
    referenced_names = set(re.findall(r"\w+", select))
    for name, query in reversed((_CTES | steps).items()):
        if name in referenced_names:
            required_ctes.insert(0, f"{name} AS ({query})")
            referenced_names.update(re.findall(r"\w+", query))
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + "\n" if required_ctes else ""
    ) + select
