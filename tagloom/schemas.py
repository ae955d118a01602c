"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

Schema = Mapping[str, str]

_QUESTION_VALUE_COLUMNS = {
    "title": "string",
    "body": "string",
    "tags": "string",
    "answer_count": "bigint",
    "score": "bigint",
    "creation_date": "timestamp",
}
QUESTIONS = {"id": "bigint", **_QUESTION_VALUE_COLUMNS}
QUESTION_UPDATES = {
    "update_id": "bigint",
    "question_id": "bigint",
    "updated_at": "timestamp",
    "is_deleted": "boolean",
    **_QUESTION_VALUE_COLUMNS,
}
# Question columns, in the order used by the staged CSV files.
EXTRACT = {
    name: QUESTIONS[name]
    for name in (
        "id",
        "body",
        "answer_count",
        "creation_date",
        "tags",
        "score",
        "title",
    )
}
TAG_REQUESTS = {"request_id": "bigint", "received_at": "timestamp", "payload": "string"}
ANSWERS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "status": "string",
    "model_version": "string",
    "tags": "string",
    "response": "string",
    "top_probability": "double",
}

MODEL_VOCABULARY = {
    "model_version": "string",
    "term_index": "bigint",
    "term": "string",
    "doc_freq": "bigint",
    "idf": "double",
}
MODEL_LABELS = {
    "model_version": "string",
    "label_index": "bigint",
    "tag": "string",
    "intercept": "double",
}
MODEL_WEIGHTS = {
    "model_version": "string",
    "label_index": "bigint",
    "weights": "array<double>",
}

TABLES: Mapping[str, Schema] = {
    "questions": QUESTIONS,
    "question_updates": QUESTION_UPDATES,
    "tag_requests": TAG_REQUESTS,
    "extract_files": {"file_name": "string", "file_text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "stop_words": {"word": "string"},
    "verbs": {"lemma": "string"},
    "irregular_verbs": {"form": "string", "lemma": "string"},
    "model_vocabulary": MODEL_VOCABULARY,
    "model_labels": MODEL_LABELS,
    "model_weights": MODEL_WEIGHTS,
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the ``schema`` columns, widening integers. Raise one ``SchemaError`` listing all mismatches."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, dtype in schema.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name].simpleString() != dtype:
            if not (dtype == "bigint" and isinstance(actual_types[name], IntegralType)):
                errors.append(
                    f"{name} is {actual_types[name].simpleString()}, not {dtype}"
                )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )
