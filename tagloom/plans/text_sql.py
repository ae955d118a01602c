"""DuckDB SQL for the queries in ``text``."""

from tagloom.plans.dataset_sql import (
    EXTRACT_TEXTS,
    PUNCTUATION,
    WHITE_SPACE,
    plain_text,
    statement,
    title_and_body,
    tokens,
    without_punctuation,
)

_PLAIN_TEXT_QUERY = f"""
    SELECT id, plain[1] AS title, plain[2] AS body
    FROM (SELECT id, [{plain_text("html")} FOR html IN [title, body]] AS plain FROM questions)"""


def _joined_tokens_query(key: str, tokens_expr: str, table: str) -> str:
    return statement(f"""
        SELECT {key}, array_to_string(items, ' ') AS tokens, len(items) AS n_tokens
        FROM (SELECT {key}, {tokens_expr} AS items FROM {table})""")


def _concat_title_and_body_items(items_expr: str) -> str:
    return (
        f"flatten([{items_expr} FOR raw IN [coalesce(title, ''), coalesce(body, '')]])"
    )


def _plain_tokens_query(token_expr: str, condition: str = "true") -> str:
    return statement(
        f"""
        SELECT doc AS id, coalesce(string_agg({token_expr}, ' ' ORDER BY part, place), '') AS tokens,
            count(token) AS n_tokens
        FROM docs LEFT JOIN (SELECT * FROM lemma_rows WHERE {condition}) USING (doc) GROUP BY doc""",
        texts=title_and_body(f"({_PLAIN_TEXT_QUERY})"),
    )


HTML_TO_TEXT = _PLAIN_TEXT_QUERY
DELETE_PUNCTUATION = f"""
    SELECT id, {without_punctuation("title")} AS title, {without_punctuation("body")} AS body
    FROM ({_PLAIN_TEXT_QUERY})"""
CLEAN_HTML_COLUMNS = f"""
    SELECT page_id, {without_punctuation("plain")} AS text,
        len(regexp_extract_all(plain, '{PUNCTUATION}')) AS n_deleted
    FROM (SELECT page_id, {plain_text("html")} AS plain FROM pages)"""
MAP_TEXT_COLUMNS = """
    SELECT id, trim(lower(coalesce(title, '')), ' ') AS title,
        trim(lower(coalesce(body, '')), ' ') AS body, tags
    FROM questions"""
LOWER_TRIM = "SELECT id, trim(lower(title), ' ') AS title, trim(lower(body), ' ') AS body FROM questions"
COERCE_TITLE = "SELECT id, coalesce(title, '') AS title FROM questions"
COMBINE_TEXT = "SELECT id, concat(title, ' ', body) AS text FROM questions"

TOKENIZE = f"""
    SELECT id, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS token
    FROM (SELECT id, {_concat_title_and_body_items(tokens("raw"))} AS items FROM questions)"""
TOKENIZE_TEXT = _joined_tokens_query(
    "request_id", tokens("question"), "parsed WHERE status = 'ok'"
)
COMPACT_TOKENS = _joined_tokens_query(
    "id",
    _concat_title_and_body_items(
        f"regexp_extract_all(raw, '[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?')"
    ),
    "questions",
)
EXTRACT_TERMS = _joined_tokens_query(
    "id",
    _concat_title_and_body_items(
        f"regexp_extract_all(lower(raw), '[^{WHITE_SPACE}]{{2,}}')"
    ),
    "questions",
)
JOIN_TOKENS = _plain_tokens_query("token")
DROP_PUNCT_TOKENS = _plain_tokens_query(
    "token", f"NOT regexp_matches(token, '^{PUNCTUATION}')"
)
LEMMATIZE = _plain_tokens_query("lemma")
REMOVE_STOP_WORDS = _plain_tokens_query(
    "token", "token NOT IN (SELECT word FROM stop_words)"
)
NORMALIZE_TEXT = statement("SELECT doc AS request_id, text, n_tokens FROM normalized")

LEMMATIZE_TOKENS = statement(
    "SELECT token, lemma, count(*) AS n_occurrences FROM lemma_rows GROUP BY ALL",
    texts=EXTRACT_TEXTS,
)

TOKEN_FUNNEL = statement(
    """
    SELECT doc AS id, count(token) AS n_tokens,
        count(*) FILTER (lemma <> token) AS n_changed,
        count(*) FILTER (is_stop) AS n_stop,
        count(*) FILTER (NOT is_stop AND length(lemma) = 1) AS n_short,
        count(*) FILTER (NOT is_stop AND length(lemma) > 1) AS n_terms
    FROM docs LEFT JOIN lemma_rows USING (doc) GROUP BY doc""",
    texts=EXTRACT_TEXTS,
)

# Common English stop words, followed by contraction fragments.
_ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
    her hers herself it its itself they them their theirs themselves what which who whom this that
    these those am is are was were be been being have has had having do does did doing a an the and
    but if or because as until while of at by for with about against between into through during
    before after above below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor not only own
    same so than too very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
    shouldn wasn weren won wouldn""".split()

IMPORT_LEXICON = f"""
    SELECT 'stop' AS kind, unnest({_ENGLISH_STOP_WORDS}) AS word, NULL::VARCHAR AS lemma
    UNION SELECT 'verb', lemma, NULL FROM verbs
    UNION SELECT 'irregular', form, lemma FROM irregular_verbs"""
