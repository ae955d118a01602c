"""Batch inference jobs that apply a stored model to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.functions.lemmas import Lexicon
from tagloom.functions.tags import join_tags
from tagloom.model import TagModel
from tagloom.operators import requests as request_operators
from tagloom.operators.scoring import decide_in_parts, tag_questions
from tagloom.sources.generations import new_generation_path
from tagloom.sources.model_store import ModelStore
from tagloom.sources.tables import write_table


def run_prediction(
    requests: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    output: str,
    version: str | None = None,
    clean_markup: bool = False,
) -> DataFrame:
    """Write one response per request to the new table ``output`` and return the stored table.

    Uses model ``version``, defaulting to the latest complete one. Nothing is written if it is missing.
    """

    def predict(df: DataFrame, model: TagModel) -> DataFrame:
        return request_operators.tag_requests(df, lexicon, model, clean_markup)

    predictions = request_operators.deduplicate_requests(
        decide_in_parts(requests, store.load_in_parts(version), predict)
    )
    return write_table(request_operators.format_answers(predictions), output)


def run_tagging(
    questions: DataFrame,
    lexicon: Lexicon,
    store: ModelStore,
    output: str,
    version: str | None = None,
) -> DataFrame:
    """Predict tags for every question and write them as a new generation that replaces ``output``."""
    model_parts = store.load_in_parts(version)
    tagged = decide_in_parts(
        questions,
        model_parts,
        lambda df, model: tag_questions(df, lexicon, model, "id"),
    )
    formatted = tagged.withColumn("predicted_tags", join_tags("predicted_tags"))
    return write_table(formatted, new_generation_path(store.spark, output))


def run_request_triage(requests: DataFrame, output: str) -> DataFrame:
    """Write deduplicated requests to ``output``, partitioned by ``status``, and return the table.

    Valid requests retain the parsed question; rejected requests retain the raw payload.
    """
    payload_expr = f"IF({request_operators.IS_VALID}, NULL, payload) AS payload"
    parsed = request_operators.parse_requests(requests)
    projected = parsed.selectExpr(
        "request_id", "received_at", "question", payload_expr, "status"
    )
    return write_table(
        request_operators.deduplicate_requests(projected), output, partition_by="status"
    )
