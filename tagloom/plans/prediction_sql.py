"""DuckDB SQL for the queries in ``prediction``."""

from tagloom.plans.dataset_sql import (
    ALL_TEXTS,
    EXTRACT_TEXTS,
    plain_text,
    statement,
    without_punctuation,
)

ANSWERS = statement("""
    SELECT request_id, received_at, status, (SELECT * FROM deployed) AS model_version, tags,
        CASE WHEN status = 'ok' THEN to_json({'tags': [tag_list]})::VARCHAR END AS response
    FROM parsed LEFT JOIN answered ON doc = request_id""")

_VECTORS_TEMPLATE = """
    SELECT doc AS {key}, coalesce(term_index, -1) AS term_index, term, coalesce(weight, 0) AS weight
    FROM docs LEFT JOIN stored_vectors USING (doc)"""

CHECK_MODEL_VERSIONS = statement("""
    SELECT model_version, coalesce(a.n, 0) AS n_terms, coalesce(b.n, 0) AS n_labels,
        coalesce(c.n, 0) AS n_weight_rows,
        CASE WHEN age IS NULL THEN 'incomplete' WHEN age = 1 THEN 'current'
            WHEN age = 2 THEN 'previous' ELSE 'older' END AS role
    FROM (SELECT model_version, count(*) AS n FROM model_vocabulary GROUP BY 1) AS a
    FULL JOIN (SELECT model_version, count(*) AS n FROM model_labels GROUP BY 1) AS b
        USING (model_version)
    FULL JOIN (SELECT model_version, count(*) AS n FROM model_weights GROUP BY 1) AS c
        USING (model_version)
    LEFT JOIN versions USING (model_version)""")

LOAD_MODEL = statement("""
    SELECT tag, term, model_version, label_index, term_index, idf,
        weights[term_index + 1] AS weight, intercept
    FROM deployed_labels JOIN model_weights USING (model_version, label_index)
    JOIN model_vocabulary USING (model_version)""")
SAVE_MODEL = LOAD_MODEL

PARSE_REQUESTS = statement("SELECT * FROM parsed")
PREDICT_TAGS = f"SELECT request_id, model_version, tags, response FROM ({ANSWERS})"
FORMAT_RESPONSES = f"SELECT request_id, response FROM ({ANSWERS})"
REQUEST_VECTORS = statement(_VECTORS_TEMPLATE.format(key="request_id"))
TFIDF = statement(_VECTORS_TEMPLATE.format(key="id"), texts=EXTRACT_TEXTS)

PREDICT_LABELS = statement("""
    SELECT doc AS request_id, string_agg(predicted::INT::VARCHAR, '' ORDER BY label_index) AS flags
    FROM margins GROUP BY doc""")

TAG_SCORES = statement(
    "SELECT doc AS request_id, tag, margin, probability, predicted FROM margins"
)

SUGGEST_TOP_TAGS = statement("""
    SELECT doc AS request_id,
        (row_number() OVER (PARTITION BY doc ORDER BY margin DESC, tag))::INT AS rank,
        tag, probability, predicted
    FROM margins QUALIFY rank <= 5""")

EXPLAIN_PREDICTIONS = statement("""
    SELECT doc AS request_id, tag,
        (row_number() OVER (PARTITION BY doc, tag ORDER BY contribution DESC, term))::INT AS rank,
        term, contribution
    FROM margins JOIN contributions USING (doc, label_index)
    WHERE predicted AND contribution > 0 QUALIFY rank <= 3""")

SERVING_SKEW = statement(
    """
    SELECT request_id, raw.tags AS raw_tags, clean.tags AS cleaned_tags, raw.n AS raw_known,
        clean.n AS cleaned_known, raw.tags <> clean.tags AS differs
    FROM treated AS raw JOIN treated AS clean USING (request_id)
    WHERE clean.is_clean AND NOT raw.is_clean""",
    texts=f"""
        SELECT unnest([[request_id, 0], [request_id, 1]]) AS doc, 1 AS part,
            unnest([question, {without_punctuation(plain_text("question"))}]) AS text
        FROM parsed WHERE status = 'ok'""",
    treated="""
        SELECT doc[1] AS request_id, doc[2] = 1 AS is_clean, tags, coalesce(sum(n), 0)::BIGINT AS n
        FROM answered LEFT JOIN stored_vectors USING (doc) GROUP BY ALL""",
)

COMPARE_MODEL_VERSIONS = statement(
    """
    SELECT tag, in_previous, in_current,
        count(*) FILTER (ages = [1, 2]) AS n_both,
        count(*) FILTER (ages = [2]) AS n_only_previous,
        count(*) FILTER (ages = [1]) AS n_only_current
    FROM (SELECT tag, bool_or(age = 2) AS in_previous, bool_or(age = 1) AS in_current
          FROM model_labels JOIN scoring_versions USING (model_version) GROUP BY tag)
    LEFT JOIN (SELECT tag, doc, list(age ORDER BY age) AS ages
               FROM margins JOIN versions USING (model_version) WHERE predicted GROUP BY ALL)
        USING (tag)
    GROUP BY ALL""",
    scoring_versions="SELECT * FROM versions WHERE age <= 2",
)

UNKNOWN_REQUEST_TERMS = statement(
    """
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank,
        count(*) AS n_requests, sum(n)::BIGINT AS n_occurrences
    FROM term_rows ANTI JOIN deployed_terms USING (term) GROUP BY term QUALIFY rank <= 200"""
)

TAG_ALL_QUESTIONS = statement(
    "SELECT doc AS id, model_version, tags AS predicted_tags, top_probability FROM answered",
    texts=ALL_TEXTS,
)
