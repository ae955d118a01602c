"""DuckDB SQL for the queries in ``quality``."""

from functools import partial

from tagloom.plans.dataset_sql import ALL_TEXTS, EXTRACT_TEXTS, statement

_extract_statement = partial(statement, texts=EXTRACT_TEXTS)
_CONFUSION_COUNTS = """
    count(*) FILTER (actual AND predicted) AS tp,
    count(*) FILTER (NOT actual AND predicted) AS fp,
    count(*) FILTER (actual AND NOT predicted) AS fn"""
_F1 = "2 * tp / nullif(2 * tp + fp + fn, 0)"

EVALUATE_PER_TAG = _extract_statement(f"""
    SELECT tag, {_CONFUSION_COUNTS}, count(*) FILTER (NOT actual AND NOT predicted) AS tn,
        tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, {_F1} AS f1
    FROM outcomes GROUP BY tag""")

EVALUATE_VERSIONS = _extract_statement(
    f"""
    SELECT model_version, n_questions, n_labels,
        tp / nullif(tp + fp, 0) AS micro_precision, tp / nullif(tp + fn, 0) AS micro_recall,
        {_F1} AS micro_f1, macro_f1, (fp + fn) / (n_questions * n_labels) AS hamming_loss,
        exact_match
    FROM (SELECT model_version, {_CONFUSION_COUNTS} FROM outcomes GROUP BY 1)
    JOIN (SELECT model_version, count(*) AS n_labels, avg(coalesce({_F1}, 0)) AS macro_f1
          FROM (SELECT model_version, tag, {_CONFUSION_COUNTS} FROM outcomes GROUP BY 1, 2)
          GROUP BY 1) USING (model_version)
    JOIN (SELECT model_version, count(*) AS n_questions, avg(is_exact::INT) AS exact_match
          FROM (SELECT model_version, doc, bool_and(actual = predicted) AS is_exact
                FROM outcomes GROUP BY 1, 2)
          GROUP BY 1) USING (model_version)""",
    scoring_versions="SELECT * FROM versions",
)

TAG_AUC = _extract_statement("""
    SELECT tag, count(*) FILTER (actual) AS n_positive, count(*) FILTER (NOT actual) AS n_negative,
        (sum(mid_rank) FILTER (actual) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT tag, actual, rank() OVER (PARTITION BY tag ORDER BY round(margin, 9))
            + (count(*) OVER (PARTITION BY tag, round(margin, 9)) - 1) / 2 AS mid_rank
        FROM outcomes)
    GROUP BY tag""")

TUNE_THRESHOLDS = _extract_statement(
    """
    SELECT *, max(f1) FILTER (threshold_pct = 50) OVER (PARTITION BY tag) AS default_f1 FROM tried
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY f1 DESC, threshold_pct) = 1""",
    tried=f"""
        SELECT tag, threshold_pct, {_CONFUSION_COUNTS}, coalesce({_F1}, 0) AS f1
        FROM (SELECT *, probability > threshold_pct / 100 AS predicted FROM (
            SELECT tag, actual, probability, unnest(range(1, 100))::INT AS threshold_pct
            FROM outcomes))
        GROUP BY tag, threshold_pct""",
)

CALIBRATION_BINS = _extract_statement("""
    SELECT tag, least(floor(10 * probability), 9)::INT AS bin, count(*) AS n_questions,
        count(*) FILTER (actual) AS n_positive, avg(probability) AS mean_probability,
        avg(actual::INT) AS positive_rate
    FROM outcomes GROUP BY 1, 2""")

PRECISION_AT_K = _extract_statement(
    """
    SELECT k, count(*) AS n_questions, avg(hits / k) AS precision, avg(hits / n_true) AS recall,
        avg((hits > 0)::INT) AS hit_rate
    FROM (SELECT k, count(*) FILTER (rank <= k) AS hits, count(*) AS n_true
          FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS k FROM true_ranks) GROUP BY doc, k)
    GROUP BY k""",
    true_ranks="""
        SELECT doc, row_number() OVER (PARTITION BY doc ORDER BY margin DESC, tag) AS rank
        FROM outcomes QUALIFY actual""",
)

TAG_CONFUSION = _extract_statement("""
    SELECT missed.tag AS missed_tag, wrong.tag AS wrong_tag, count(*) AS n_questions,
        count(*) / n_missed AS share
    FROM (SELECT doc, tag, count(*) OVER (PARTITION BY tag) AS n_missed
          FROM outcomes WHERE actual AND NOT predicted) AS missed
    JOIN (SELECT doc, tag FROM outcomes WHERE predicted AND NOT actual) AS wrong USING (doc)
    GROUP BY missed.tag, wrong.tag, n_missed""")

MONTHLY_MODEL_QUALITY = _extract_statement(f"""
    SELECT date_trunc('month', creation_date)::DATE AS month, count(DISTINCT doc) AS n_questions,
        count(DISTINCT doc) FILTER (actual) AS n_labelled,
        count(DISTINCT doc) FILTER (predicted) AS n_predicted, {_CONFUSION_COUNTS}, {_F1} AS micro_f1
    FROM outcomes JOIN selected ON id = doc GROUP BY 1""")

RETAG_CANDIDATES = statement(
    """
    SELECT doc AS id, tag, CASE WHEN actual THEN 'remove' ELSE 'add' END AS action, probability
    FROM outcomes WHERE CASE WHEN actual THEN probability < 0.02 ELSE probability > 0.9 END""",
    texts=ALL_TEXTS,
)
