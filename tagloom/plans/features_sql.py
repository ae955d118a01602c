"""DuckDB reference SQL for the queries in ``features``."""

from functools import partial

from tagloom.plans.dataset_sql import EXAMPLE_TEXTS, statement

_examples_statement = partial(statement, texts=EXAMPLE_TEXTS)

TRAINING_EXAMPLES = _examples_statement(
    "SELECT id, text, tags FROM normalized JOIN labelled ON id = doc"
)
SELECT_EXAMPLES = TRAINING_EXAMPLES
DOCUMENT_TERM_COUNTS = _examples_statement(
    "SELECT doc AS id, term, n AS n_occurrences FROM term_rows"
)
TERM_STATS = _examples_statement(
    "SELECT term, n_occurrences, doc_freq FROM corpus_terms"
)
FIT_VOCABULARY = _examples_statement("SELECT * FROM fitted_terms")
SELECT_VOCABULARY = _examples_statement(
    "SELECT term, term_index, n_occurrences FROM fitted_terms"
)
FIT_IDF = _examples_statement("SELECT term, doc_freq, idf FROM fitted_terms")

FIT_PRUNED_VOCABULARY = _examples_statement(
    "SELECT * FROM fitted_terms",
    eligible_terms="""
        SELECT * FROM corpus_terms
        WHERE (SELECT count(*) FROM docs) BETWEEN 4 * doc_freq AND 200 * doc_freq""",
)

TFIDF_FEATURES = _examples_statement("""
    SELECT doc AS id, coalesce(term_index, -1) AS term_index, term, coalesce(weight, 0) AS weight
    FROM docs LEFT JOIN fitted_vectors USING (doc)""")

TAG_TERM_PROFILES = _examples_statement(
    """
    SELECT tag, term,
        (row_number() OVER (PARTITION BY tag ORDER BY round(gap, 9) DESC, term))::INT AS rank,
        mean_with, gap
    FROM gaps QUALIFY rank <= 10""",
    gaps="""
        SELECT tag, term, coalesce(total, 0) / n AS mean_with,
            mean_with - coalesce(
                (overall - coalesce(total, 0)) / nullif((SELECT count(*) FROM docs) - n, 0), 0) AS gap
        FROM (SELECT tag, count(*) AS n, unnest((SELECT list(term) FROM fitted_terms)) AS term
              FROM label_pairs GROUP BY tag)
        JOIN (SELECT term, sum(weight) AS overall FROM fitted_vectors GROUP BY term) USING (term)
        LEFT JOIN (SELECT tag, term, sum(weight) AS total
                   FROM fitted_vectors JOIN label_pairs ON id = doc GROUP BY ALL) USING (tag, term)""",
)

TRAIN_TEST_SPLIT = statement("""
    SELECT id, CASE WHEN row_number() OVER (ORDER BY md5('0:' || id), id) <= ceil(count(*) OVER () / 5)
        THEN 'test' ELSE 'train' END AS split
    FROM labelled""")

STABLE_SPLIT = statement("""
    SELECT id, CASE WHEN md5('0:' || id) < '33333333' THEN 'test' ELSE 'train' END AS split
    FROM selected""")

VOCABULARY_DRIFT = _examples_statement("""
    SELECT term,
        CASE WHEN old.idf IS NULL THEN 'added' WHEN new.idf IS NULL THEN 'dropped'
            ELSE 'kept' END AS change,
        old.idf AS old_idf, coalesce(seen.doc_freq, 0) AS doc_freq,
        coalesce(seen.idf, ln(1 + (SELECT count(*) FROM docs)) + 1) AS new_idf
    FROM deployed_terms AS old FULL JOIN fitted_terms AS new USING (term)
    LEFT JOIN corpus_terms AS seen USING (term)""")
