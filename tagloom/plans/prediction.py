"""Queries that apply the deployed model to requests and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.jobs.predict import run_prediction, run_request_triage, run_tagging
from tagloom.operators import features, requests, scoring
from tagloom.operators.documents import prepare_text
from tagloom.operators.evaluation import label_scores
from tagloom.plans.dataset import Dataset
from tagloom.sources.model_store import list_versions
from tagloom.sources.scratch import create_scratch_table_path

MODEL_COLUMNS = (
    "tag",
    "term",
    "model_version",
    "label_index",
    "term_index",
    "idf",
    "weight",
    "intercept",
)


def check_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored model versions are complete and which one is used for prediction."""
    return list_versions(Dataset(spark, data_dir).store.tables())


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deployed model as one row per label and term."""
    return (
        Dataset(spark, data_dir)
        .store.version_tables()
        .to_frame()
        .select(*MODEL_COLUMNS)
    )


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed model to a new store and read it back."""
    data = Dataset(spark, data_dir)
    store = data.new_store()
    store.copy_version(data.store)
    return store.version_tables().to_frame().select(*MODEL_COLUMNS)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into a question or an error status. Rejected payloads are quarantined."""
    raw_requests = Dataset(spark, data_dir).texts("tag_requests")
    parsed_requests = run_request_triage(
        raw_requests, create_scratch_table_path(spark, "requests")
    )
    return parsed_requests.select("request_id", "received_at", "status", "question")


def predict_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job and return the tags and JSON response for each request."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_table_path(spark, "answers")
    predictions = run_prediction(
        data.texts("tag_requests"), data.lexicon, data.store, output_path
    )
    return predictions.select("request_id", "model_version", "tags", "response")


def format_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each request."""
    data = Dataset(spark, data_dir)
    tagged = requests.tag_requests(
        data.texts("tag_requests"), *data.lexicon_and_model()
    )
    return requests.deduplicate_requests(
        requests.format_answers(tagged).select("request_id", "response")
    )


def _request_vectors(data: Dataset) -> DataFrame:
    lexicon, model = data.lexicon_and_model()
    valid_requests = requests.valid_requests(data.texts("tag_requests"))
    vectors = features.vectorize(
        requests.request_terms(valid_requests, lexicon), model.vocabulary
    )
    return requests.deduplicate_requests(vectors.select("request_id", "features"))


def _scored_requests(data: Dataset) -> DataFrame:
    return scoring.add_margins(_request_vectors(data), data.model)


def request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid request's TF-IDF vector using the stored vocabulary, one row per entry."""
    data = Dataset(spark, data_dir)
    return features.feature_rows(
        _request_vectors(data), data.model.vocabulary, "request_id"
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selected question's TF-IDF vector using the stored vocabulary."""
    data = Dataset(spark, data_dir)
    vocabulary = data.model.vocabulary
    vectors = features.vectorize(
        prepare_text(data.selected_texts(), data.lexicon), vocabulary
    )
    return features.feature_rows(vectors, vocabulary)


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's predictions as 0/1 flags in label order."""
    flags = expr(
        "array_join(transform(margins, margin -> IF(margin > 0, '1', '0')), '')"
    )
    return _scored_requests(Dataset(spark, data_dir)).select(
        "request_id", flags.alias("flags")
    )


def tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin, probability and prediction for each valid request and label."""
    data = Dataset(spark, data_dir)
    scores = label_scores(_scored_requests(data), data.model.labels)
    return scores.select("request_id", "tag", "margin", "probability", "predicted")


def suggest_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most probable tags per valid request, even if none passes the threshold."""
    data = Dataset(spark, data_dir)
    return scoring.suggest_tags(_scored_requests(data), data.model, 5, "request_id")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three request terms that contribute most to each predicted tag."""
    data = Dataset(spark, data_dir)
    return scoring.explain_predictions(
        _scored_requests(data), data.model, 3, "request_id"
    )


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how predictions change when requests are cleaned the same way as training text."""
    data = Dataset(spark, data_dir)
    return requests.serving_skew(data.texts("tag_requests"), *data.lexicon_and_model())


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction changes per tag between the previous and deployed model versions."""
    data = Dataset(spark, data_dir)
    previous_model = (
        data.store.load(before=data.model.version)
        if data.store.versions()[1:]
        else None
    )
    return requests.compare_models(
        data.texts("tag_requests"), data.lexicon, previous_model, data.model
    )


def unknown_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's top 200 out-of-vocabulary terms by request count."""
    data = Dataset(spark, data_dir)
    lexicon, model = data.lexicon_and_model()
    return requests.unknown_terms(
        data.texts("tag_requests"), lexicon, model.vocabulary, 200
    )


def tag_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tags for all questions and write them to a table."""
    data = Dataset(spark, data_dir)
    output_path = create_scratch_table_path(spark, "predictions")
    return run_tagging(data.texts("questions"), data.lexicon, data.store, output_path)
