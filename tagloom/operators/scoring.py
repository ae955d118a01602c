"""Score text with a tag model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    concat,
    desc,
    expr,
    flatten,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from tagloom.frames import union_parts
from tagloom.functions.lemmas import Lexicon
from tagloom.functions.scores import top_k_labels, predicted_tags, probability
from tagloom.kernels import SparseRows, to_list_array
from tagloom.model import TagModel
from tagloom.operators.documents import prepare_text
from tagloom.operators.features import (
    explode_vectors,
    vector_indices,
    vector_values,
    vectorize,
)
from tagloom.sources.scratch import (
    materialize,
    create_scoped_broadcast,
    create_scratch_folder,
    scratch_scope,
    temporary_folder,
)

# A model is far larger with one row per weight than as a matrix. Above this limit, use a shuffle join.
_MAX_BROADCAST_ROWS = 1_000_000


def _compute_margins(spark: SparkSession, model: TagModel, features_col: str) -> Column:
    broadcast_params = create_scoped_broadcast(
        spark, (np.ascontiguousarray(model.weights.T), model.intercepts)
    )

    def compute_batch_margins(indices: pa.Array, values: pa.Array) -> pa.Array:
        weights, intercepts = broadcast_params.value
        return to_list_array(
            SparseRows.from_arrow(indices, values) @ weights + intercepts
        )

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF into a filter.
    margins_udf = arrow_udf(compute_batch_margins, "array<double>").asNondeterministic()
    return margins_udf(vector_indices(features_col), vector_values(features_col))


def add_margins(vectors: DataFrame, model: TagModel) -> DataFrame:
    """Add ``margins``, the array of ``w.x + b`` for each label, to a DataFrame with ``features``.

    The weights are broadcast and each Arrow batch is scored with one sparse matrix product. This
    needs no shuffle, whereas a join would produce a row per term and label and shuffle the sums.
    """
    return vectors.withColumn(
        "margins", _compute_margins(vectors.sparkSession, model, "features")
    )


def add_predictions_per_model(
    documents: DataFrame, models: Sequence[TagModel]
) -> DataFrame:
    """Add ``predictions``, one array of predicted tags per model, to a DataFrame with ``terms``."""
    scored, margin_cols = documents, {}
    for index, model in enumerate(models):
        features_col = f"_features_{index}"
        scored = vectorize(scored, model.vocabulary).withColumnRenamed(
            "features", features_col
        )
        margin_cols[f"_margins_{index}"] = _compute_margins(
            documents.sparkSession, model, features_col
        )
    tags_per_model = array(
        *(
            predicted_tags(name, model.labels)
            for name, model in zip(margin_cols, models)
        )
    )
    predictions = tags_per_model.cast("array<array<string>>").alias("predictions")
    return scored.withColumns(margin_cols).select(*documents.columns, predictions)


def score_terms(documents: DataFrame, model: TagModel) -> DataFrame:
    """Add ``features``, ``n_known`` and ``margins`` to a DataFrame with ``terms``."""
    return add_margins(vectorize(documents, model.vocabulary), model)


def predict_in_parts(
    documents: DataFrame, shard_loaders: Sequence[Callable[[], TagModel]]
) -> tuple[DataFrame, list[str]]:
    """Add ``n_known`` and ``margins``, loading one model shard at a time.

    Also returns the model's labels. Each shard takes one pass, so multiple shards require batch input.
    """
    if len(shard_loaders) == 1:
        model = shard_loaders[0]()
        return score_terms(documents, model), model.labels
    scored = documents.withColumn("margins", array().cast("array<double>"))
    labels = []
    output_dir = create_scratch_folder(documents.sparkSession, "margins")
    with temporary_folder(documents.sparkSession, "margins") as temp_dir:
        for load_shard in shard_loaders:
            with scratch_scope():
                model = load_shard()
                shard_scored = score_terms(
                    scored.withColumnRenamed("margins", "_earlier"), model
                )
                scored = shard_scored.select(
                    *documents.columns,
                    "n_known",
                    concat("_earlier", "margins").alias("margins"),
                )
                scored = materialize(
                    scored, output_dir if load_shard is shard_loaders[-1] else temp_dir
                )
            labels += model.labels
    return scored, labels


def score_questions(
    questions: DataFrame, lexicon: Lexicon, model: TagModel
) -> DataFrame:
    """Score raw questions, applying the same title and body preprocessing as training."""
    return score_terms(prepare_text(questions, lexicon), model)


def decisions(scored: DataFrame, model: TagModel, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, ``model_version``, ``predicted_tags`` and ``top_probability``."""
    return scored.select(
        *passthrough_cols,
        lit(model.version).alias("model_version"),
        predicted_tags("margins", model.labels).alias("predicted_tags"),
        probability(array_max("margins")).alias("top_probability"),
    )


def decide_in_parts(
    df: DataFrame,
    shard_loaders: Sequence[Callable[[], TagModel]],
    predict_fn: Callable[[DataFrame, TagModel], DataFrame],
) -> DataFrame:
    """Compute ``decisions``, loading one model shard at a time. Multiple shards require batch input."""
    if len(shard_loaders) == 1:
        return predict_fn(df, shard_loaders[0]())
    scratch_dir = create_scratch_folder(df.sparkSession, "decisions")
    shard_predictions = []
    for load_shard in shard_loaders:
        with scratch_scope():
            shard_predictions.append(
                materialize(predict_fn(df, load_shard()), scratch_dir)
            )
    combined = union_parts(shard_predictions)
    return combined.groupBy(
        *combined.drop("predicted_tags", "top_probability").columns
    ).agg(
        sort_array(flatten(collect_set("predicted_tags"))).alias("predicted_tags"),
        F.max("top_probability").alias("top_probability"),
    )


def tag_questions(
    questions: DataFrame, lexicon: Lexicon, model: TagModel, *passthrough_cols: str
) -> DataFrame:
    """Score raw questions and return their ``decisions``."""
    return decisions(
        score_questions(questions, lexicon, model), model, *passthrough_cols
    )


def suggest_tags(scored: DataFrame, model: TagModel, k: int, key_col: str) -> DataFrame:
    """Return the top ``k`` labels per row by probability, regardless of the decision threshold."""
    top_labels = posexplode(top_k_labels("margins", model.labels, k)).alias(
        "position", "best"
    )
    return scored.select(key_col, top_labels).select(
        key_col,
        expr("position + 1 AS rank"),
        "best.tag",
        probability("best.margin").alias("probability"),
        expr("best.margin > 0 AS predicted"),
    )


def explain_predictions(
    scored: DataFrame, model: TagModel, n_terms: int, key_col: str
) -> DataFrame:
    """Return the terms that contribute most to the margin, per row and predicted tag."""
    positive_weights = (
        model.to_frame(scored.sparkSession)
        .filter("weight > 0")
        .selectExpr(
            "label_index", "term_index", "tag", "term", "weight AS label_weight"
        )
    )
    if model.weights.size <= _MAX_BROADCAST_ROWS:
        positive_weights = broadcast(positive_weights)
    predictions = scored.selectExpr(
        key_col, "features", "posexplode(margins) AS (label_index, margin)"
    )
    rank_window = Window.partitionBy(key_col, "tag").orderBy(
        desc("contribution"), "term"
    )
    return (
        explode_vectors(predictions.filter("margin > 0"), key_col, "label_index")
        .join(positive_weights, ["label_index", "term_index"])
        .withColumn("contribution", expr("weight * label_weight"))
        .select(
            key_col,
            "tag",
            row_number().over(rank_window).alias("rank"),
            "term",
            "contribution",
        )
        .filter(col("rank") <= n_terms)
    )
