"""Serve tag prediction requests from a batch or streaming DataFrame.

Rows with the same ``request_id`` are duplicates. Deduplication runs after text processing, once a
row has been reduced to its response or vector, to avoid shuffling payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, posexplode

from tagloom import schemas
from tagloom.frames import create_small_dataframe
from tagloom.functions.arrays import filter_not_in
from tagloom.functions.lemmas import Lexicon
from tagloom.functions.markup import clean_html
from tagloom.functions.messages import OK, format_response, parse_request
from tagloom.functions.scores import predicted_tags
from tagloom.functions.tags import join_tags
from tagloom.model import TagModel, Vocabulary
from tagloom.operators.documents import prepare_text
from tagloom.operators.ranking import item_counts, top_k
from tagloom.operators.scoring import (
    add_predictions_per_model,
    decisions,
    predict_in_parts,
    score_terms,
)

IS_VALID = f"status = '{OK}'"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each payload, adding ``status`` and ``question``. Malformed payloads never raise."""
    # Use a generator so that filtering on status does not parse the payload again.
    return requests.select("*", inline(array(parse_request("payload"))))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id, question`` for valid requests, including duplicates."""
    return parse_requests(requests).filter(IS_VALID).select("request_id", "question")


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Keep one row per request. Map-side deduplication prevents skew from heavily repeated IDs."""
    return df.dropDuplicates(["request_id"])


def request_terms(
    parsed: DataFrame, lexicon: Lexicon, clean_markup: bool = False
) -> DataFrame:
    """Replace ``question`` with its normalized ``text`` and ``terms``.

    The raw question is used by default. With ``clean_markup``, markup and punctuation are stripped
    first, as they are for training text; ``serving_skew`` measures the difference.
    """
    return prepare_text(parsed, lexicon, ["question"], clean_markup)


def score_requests(
    requests: DataFrame, lexicon: Lexicon, model: TagModel, clean_markup: bool = False
) -> DataFrame:
    """Parse and score every row. ``margins`` is null unless the request is valid."""
    scored, _ = score_requests_in_parts(
        requests, lexicon, [lambda: model], clean_markup
    )
    return scored


def score_requests_in_parts(
    requests: DataFrame,
    lexicon: Lexicon,
    part_loaders: Sequence[Callable[[], TagModel]],
    clean_markup: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return the scored requests and labels for a model of any size, loading it in parts."""
    scored, labels = predict_in_parts(
        request_terms(parse_requests(requests), lexicon, clean_markup), part_loaders
    )
    return scored.withColumn("margins", expr(f"IF({IS_VALID}, margins, NULL)")), labels


def tag_requests(
    requests: DataFrame, lexicon: Lexicon, model: TagModel, clean_markup: bool = False
) -> DataFrame:
    """Return the ``decisions`` for every row, along with its ``received_at`` and ``status``."""
    scored = score_requests(requests, lexicon, model, clean_markup)
    return decisions(scored, model, "request_id", "received_at", "status")


def format_answers(tagged: DataFrame) -> DataFrame:
    """Format decisions as ``tags`` and a JSON ``response``. Both are null for invalid requests."""
    tags = expr(f"IF({IS_VALID}, predicted_tags, NULL)")
    formatted = tagged.withColumns(
        {"tags": join_tags(tags), "response": format_response(tags)}
    )
    return formatted.select(*schemas.ANSWERS)


def serving_skew(requests: DataFrame, lexicon: Lexicon, model: TagModel) -> DataFrame:
    """Compare each request's tags and known-term count with and without training-time cleaning."""
    variants = posexplode(array("question", clean_html("question")))
    variants_df = valid_requests(requests).select(
        "request_id", variants.alias("cleaned", "question")
    )
    return (
        score_terms(request_terms(variants_df, lexicon), model)
        .withColumn("tags", join_tags(predicted_tags("margins", model.labels)))
        .groupBy("request_id")
        .agg(
            expr("min_by(tags, cleaned) AS raw_tags"),
            expr("max_by(tags, cleaned) AS cleaned_tags"),
            expr("min_by(n_known, cleaned) AS raw_known"),
            expr("max_by(n_known, cleaned) AS cleaned_known"),
        )
        .withColumn("differs", expr("raw_tags != cleaned_tags"))
    )


def compare_models(
    requests: DataFrame, lexicon: Lexicon, previous: TagModel | None, current: TagModel
) -> DataFrame:
    """Count the requests where each tag is predicted by both models or by only one of them."""
    models = [current, previous] if previous else [current]
    predictions = add_predictions_per_model(
        request_terms(valid_requests(requests), lexicon), models
    )
    counts = (
        deduplicate_requests(predictions.select("request_id", "predictions"))
        .selectExpr(
            "predictions[0] AS new", "coalesce(get(predictions, 1), array()) AS old"
        )
        .selectExpr("old", "new", "explode(array_union(old, new)) AS tag")
        .selectExpr(
            "tag", "array_contains(old, tag) AS was", "array_contains(new, tag) AS now"
        )
        .groupBy("tag")
        .agg(
            expr("count_if(was AND now) AS n_both"),
            expr("count_if(NOT now) AS n_only_previous"),
            expr("count_if(NOT was) AS n_only_current"),
        )
    )
    old_labels = set(previous.labels if previous else ())
    new_labels = set(current.labels)
    labels_df = create_small_dataframe(
        requests.sparkSession,
        [
            (tag, tag in old_labels, tag in new_labels)
            for tag in sorted(old_labels | new_labels)
        ],
        {"tag": "string", "in_previous": "boolean", "in_current": "boolean"},
    )
    return labels_df.join(counts, "tag", "left").fillna(0)


def unknown_terms(
    requests: DataFrame, lexicon: Lexicon, vocabulary: Vocabulary, n_terms: int
) -> DataFrame:
    """Return the out-of-vocabulary terms that appear in the most requests."""
    oov_terms = request_terms(valid_requests(requests), lexicon).select(
        "request_id", filter_not_in("terms", vocabulary.terms).alias("terms")
    )
    counts = item_counts(deduplicate_requests(oov_terms), "terms", "term")
    ranked = top_k(
        counts.withColumnRenamed("n_rows", "n_requests"), n_terms, "n_requests", "term"
    )
    return ranked.select("term", "rank", "n_requests", "n_occurrences")
