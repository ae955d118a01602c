"""Evaluate model predictions against the tags assigned by question authors.

``scored`` has one row per question, with the model's ``margins`` and a ``tags`` array of
ground-truth labels. ``outcomes`` has one row per question and label. Outcomes are aggregated
map-side, so only the ROC AUC computation shuffles more than a few rows per label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from tagloom import kernels
from tagloom.frames import create_small_dataframe, union_parts
from tagloom.functions.arrays import filter_in, string_array
from tagloom.functions.dates import utc_month
from tagloom.functions.lemmas import Lexicon
from tagloom.functions.scores import top_k_labels, predicted_tags, probability
from tagloom.functions.tags import label_indexes, split_tags
from tagloom.model import TagModel
from tagloom.operators.documents import prepare_text
from tagloom.operators.labels import drop_untagged, restrict_tags
from tagloom.operators.scoring import (
    add_predictions_per_model,
    predict_in_parts,
    score_questions,
)
from tagloom.sources.scratch import materialize, temporary_folder

_MIN_PROBABILITY = 1e-15
_F1 = "try_divide(2 * tp, 2 * tp + fp + fn)"


def score_against_truth(
    questions: DataFrame, lexicon: Lexicon, model: TagModel
) -> DataFrame:
    """Convert raw questions to ``scored`` rows, ignoring tags that are not model labels."""
    return score_questions(restrict_tags(questions, model.labels), lexicon, model)


def score_parts_against_truth(
    questions: DataFrame,
    lexicon: Lexicon,
    part_loaders: Sequence[Callable[[], TagModel]],
) -> tuple[DataFrame, list[str]]:
    """Return the ``scored`` rows and labels for a model of any size, loading it in parts."""
    scored, labels = predict_in_parts(
        prepare_text(questions, lexicon).drop("text"), part_loaders
    )
    return restrict_tags(scored, labels), labels


def label_scores(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode to one row per label, adding ``label_index, margin, tag, probability, predicted``."""
    return scored.selectExpr(
        "*", "posexplode(margins) AS (label_index, margin)"
    ).withColumns(
        {
            "tag": get(string_array(labels), "label_index"),
            "probability": probability("margin"),
            "predicted": expr("margin > 0"),
        }
    )


def label_outcomes(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``label_scores`` with an ``actual`` flag for whether the question has the label."""
    return label_scores(scored, labels).withColumn(
        "actual", expr("array_contains(tags, tag)")
    )


def _label_table(spark: SparkSession, labels: Sequence[str]) -> DataFrame:
    return create_small_dataframe(spark, zip(labels), {"tag": "string"})


def fill_missing_labels(
    metrics: DataFrame, labels: Sequence[str], **defaults
) -> DataFrame:
    """Add default rows for missing labels. ``metrics`` must have at most one row per ``tag``."""
    labels_df = _label_table(metrics.sparkSession, labels)
    return labels_df.join(metrics, "tag", "left").fillna(defaults)


def outcome_summary(outcomes: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and log loss for each group of outcomes."""
    true_class_prob = (
        f"greatest(IF(actual, probability, 1 - probability), {_MIN_PROBABILITY})"
    )
    return (
        outcomes.groupBy(*group_cols)
        .agg(
            expr("count_if(actual AND predicted) AS tp"),
            expr("count_if(NOT actual AND predicted) AS fp"),
            expr("count_if(actual AND NOT predicted) AS fn"),
            expr("count_if(NOT actual AND NOT predicted) AS tn"),
            expr(f"avg(abs(ln({true_class_prob}))) AS log_loss"),
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
            f"{_F1} AS f1",
        )
    )


def per_tag_quality(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each label."""
    summary = outcome_summary(label_outcomes(scored, labels), "tag").drop("log_loss")
    return fill_missing_labels(summary, labels, tp=0, fp=0, fn=0, tn=0)


def tag_auc(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC for each label, with margins quantized to nine decimal places.

    AUC is the fraction of correctly ordered positive-negative pairs, counted using running totals.
    One window per label would put the whole corpus in one task, so margins are bucketed into bands
    of width 0.001. Each task pre-aggregates equal margins before the only large shuffle, after
    which a band has at most a million rows. Pairs are counted within each band, then across bands.
    """
    band_window = (
        "OVER (PARTITION BY band, label_index ORDER BY level ROWS UNBOUNDED PRECEDING)"
    )
    label_window = (
        "OVER (PARTITION BY label_index ORDER BY band ROWS UNBOUNDED PRECEDING)"
    )
    class_totals = [F.sum(name).alias(name) for name in ("n_positive", "n_negative")]
    auc_by_tag = (
        scored.select("margins", label_indexes("tags", labels).alias("labels"))
        .mapInArrow(kernels.count_levels, kernels.LEVELS_SCHEMA)
        .selectExpr("*", "floor(level / 1e6) AS band")
        .repartition("band", "label_index")
        .groupBy("band", "label_index", "level")
        .agg(*class_totals)
        # Each positive outranks the negatives at lower levels; ties count as half.
        .selectExpr("*", f"sum(n_negative) {band_window} - n_negative / 2 AS beaten")
        .groupBy("band", "label_index")
        .agg(*class_totals, expr("sum(n_positive * beaten) AS wins_within"))
        .selectExpr("*", f"sum(n_negative) {label_window} - n_negative AS beaten")
        .groupBy("label_index")
        .agg(
            *class_totals,
            expr("sum(wins_within + double(n_positive) * beaten) AS wins"),
        )
        .select(
            get(string_array(labels), "label_index").alias("tag"),
            "n_positive",
            "n_negative",
            expr("try_divide(wins, double(n_positive) * n_negative) AS auc"),
        )
    )
    return fill_missing_labels(auc_by_tag, labels, n_positive=0, n_negative=0)


def tune_thresholds(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Find the whole-percent threshold that maximizes F1 per label, choosing the lowest on ties.

    Each outcome is counted once, in the bucket of the highest threshold it exceeds. Running totals
    over the 99 buckets give the confusion counts at every threshold.
    """
    nearest_pct = "rint(probability * 100)"
    bucket_expr = (
        f"int(least(99, {nearest_pct} - IF(probability > {nearest_pct} / 100, 0, 1)))"
    )
    histogram = (
        label_outcomes(scored, labels)
        .groupBy("tag", expr(f"{bucket_expr} AS threshold_pct"))
        .agg(
            expr("count_if(actual) AS n_true"), expr("count_if(NOT actual) AS n_false")
        )
    )
    all_thresholds = _label_table(scored.sparkSession, labels).selectExpr(
        "tag",
        "explode(sequence(1, 99)) AS threshold_pct",
        "0L AS n_true",
        "0L AS n_false",
    )
    threshold_window = "OVER (PARTITION BY tag ORDER BY threshold_pct DESC)"
    return (
        histogram.union(all_thresholds)
        .selectExpr(
            "tag",
            "threshold_pct",
            f"sum(n_true) {threshold_window} AS tp",
            f"sum(n_false) {threshold_window} AS fp",
            f"sum(n_true) OVER (PARTITION BY tag) - sum(n_true) {threshold_window} AS fn",
        )
        .filter("threshold_pct >= 1")
        .selectExpr("*", f"coalesce({_F1}, 0D) AS f1")
        .groupBy("tag")
        .agg(
            expr(
                "max_by((threshold_pct, tp, fp, fn, f1), (f1, -threshold_pct)) AS best"
            ),
            expr("max(IF(threshold_pct = 50, f1, NULL)) AS default_f1"),
        )
        .select("tag", "best.*", "default_f1")
    )


def calibration_bins(
    scored: DataFrame, labels: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and observed positive rate per label and probability bin."""
    return (
        label_outcomes(scored, labels)
        .groupBy(
            "tag",
            expr(f"int(least(floor({n_bins} * probability), {n_bins - 1})) AS bin"),
        )
        .agg(
            expr("count(*) AS n_questions"),
            expr("count_if(actual) AS n_positive"),
            expr("avg(probability) AS mean_probability"),
        )
        .selectExpr("*", "n_positive / n_questions AS positive_rate")
    )


def retag_candidates(
    scored: DataFrame,
    labels: Sequence[str],
    add_above: float = 0.9,
    remove_below: float = 0.02,
) -> DataFrame:
    """Suggest labels to ``add`` or ``remove`` where the model confidently disagrees with a tag."""
    action = f"""CASE
        WHEN NOT actual AND probability > {add_above}D THEN 'add'
        WHEN actual AND probability < {remove_below}D THEN 'remove' END AS action"""
    outcomes = label_outcomes(scored, labels)
    return outcomes.selectExpr("id", "tag", action, "probability").filter(
        "action IS NOT NULL"
    )


def precision_at_k(scored: DataFrame, labels: Sequence[str], max_k: int) -> DataFrame:
    """Compute precision, recall and hit rate at each k up to ``max_k`` for labelled questions."""
    suggested_tags = top_k_labels("margins", labels, max_k)["tag"]
    metrics = (
        drop_untagged(scored)
        .select("tags", suggested_tags.alias("suggested"))
        .selectExpr("*", f"explode(sequence(1, {max_k})) AS k")
        .selectExpr("*", "size(array_intersect(slice(suggested, 1, k), tags)) AS hits")
        .groupBy("k")
        .agg(
            expr("count(*) AS n_questions"),
            expr("avg(hits) / k AS precision"),
            expr("avg(hits / size(array_distinct(tags))) AS recall"),
            expr("avg(int(hits > 0)) AS hit_rate"),
        )
    )
    k_values = create_small_dataframe(
        scored.sparkSession, [(k + 1,) for k in range(max_k)], {"k": "int"}
    )
    return k_values.join(metrics, "k", "left").fillna({"n_questions": 0})


def _with_label_sets(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Add ``truth`` and ``predicted`` label arrays, which avoid exploding to one row per label."""
    return scored.withColumns(
        {
            "truth": array_distinct("tags"),
            "predicted": predicted_tags("margins", labels),
        }
    )


def tag_confusion(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Count how often each false-positive label co-occurs with each false-negative label.

    Each task pre-aggregates its questions into a label-by-label matrix, and only that is shuffled.
    """
    return (
        _with_label_sets(scored, labels)
        .selectExpr("*", "explode(array_except(truth, predicted)) AS missed_tag")
        # Append a null sentinel whose count is the tag's total number of false negatives.
        .selectExpr(
            "missed_tag",
            "explode(array_append(array_except(predicted, truth), NULL)) AS wrong_tag",
        )
        .groupBy("missed_tag", "wrong_tag")
        .agg(count("*").alias("n_questions"))
        .selectExpr(
            "*",
            "n_questions / max(n_questions) OVER (PARTITION BY missed_tag) AS share",
        )
        .filter("wrong_tag IS NOT NULL")
    )


def monthly_quality(scored: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute label coverage and micro-averaged F1 per UTC month of ``creation_date``."""
    return (
        _with_label_sets(scored, labels)
        .selectExpr("*", "size(array_intersect(truth, predicted)) AS hits")
        .groupBy(utc_month("creation_date").alias("month"))
        .agg(
            expr("count(*) AS n_questions"),
            expr("count_if(size(truth) > 0) AS n_labelled"),
            expr("count_if(size(predicted) > 0) AS n_predicted"),
            expr("sum(hits) AS tp"),
            expr("sum(size(predicted) - hits) AS fp"),
            expr("sum(size(truth) - hits) AS fn"),
        )
        .selectExpr("*", f"{_F1} AS micro_f1")
    )


def compare_models_by_role(
    documents: DataFrame,
    loaders_by_role: Mapping[str, Sequence[Callable[[], TagModel]]],
) -> DataFrame:
    """Compute ``role, n_test, n_true, tp, fp, micro_f1`` per model from raw ``tags`` and ``terms``.

    ``loaders_by_role`` maps each role to its model's part loaders. The ground truth is the distinct
    tags in the union of all models' labels, so no model benefits from having fewer or easier labels.
    """
    scored_by_role = {
        role: predict_in_parts(documents, loaders)
        for role, loaders in loaders_by_role.items()
    }
    all_labels = [tag for _, labels in scored_by_role.values() for tag in labels]
    totals = union_parts(
        _with_label_sets(restrict_tags(scored, all_labels), labels)
        .selectExpr("*", "size(array_intersect(truth, predicted)) AS hits")
        .agg(
            lit(role).alias("role"),
            expr("count(*) AS n_test"),
            expr("sum(size(truth)) AS n_true"),
            expr("sum(hits) AS tp"),
            expr("sum(size(predicted) - hits) AS fp"),
        )
        for role, (scored, labels) in scored_by_role.items()
    )
    return totals.fillna(0).selectExpr(
        "*", "coalesce(try_divide(2 * tp, tp + fp + n_true), 0D) AS micro_f1"
    )


def compare_quality(
    questions: DataFrame, lexicon: Lexicon, models: Sequence[TagModel]
) -> DataFrame:
    """Compute overall multi-label metrics per model, reading and normalizing the text only once."""
    label_sets = _label_sets_per_model(prepare_text(questions, lexicon), models)
    return _summarize_label_sets(
        label_sets, {model.version: len(model.labels) for model in models}
    )


def compare_quality_in_groups(
    questions: DataFrame,
    lexicon: Lexicon,
    group_loaders: Sequence[Callable[[], Sequence[TagModel]]],
) -> DataFrame:
    """Compute the ``compare_quality`` metrics for any number of models of any size.

    The normalized text is materialized, then groups of model parts are loaded, broadcast and
    applied to it one group at a time.
    """
    if len(group_loaders) == 1:
        return compare_quality(questions, lexicon, group_loaders[0]())
    with temporary_folder(questions.sparkSession, "evaluation") as scratch_dir:
        documents = prepare_text(questions, lexicon).withColumn(
            "row", monotonically_increasing_id()
        )
        documents = materialize(documents.select("row", "tags", "terms"), scratch_dir)
        group_results, n_labels = [], Counter()
        for load_group in group_loaders:
            models = load_group()
            group_results.append(
                materialize(
                    _label_sets_per_model(documents, models, "row"), scratch_dir
                )
            )
            for model in models:
                n_labels[model.version] += len(model.labels)
        merge_exprs = (
            sort_array(flatten(collect_list(name))).alias(name)
            for name in ("predicted", "truth")
        )
        label_sets = (
            union_parts(group_results).groupBy("row", "model_version").agg(*merge_exprs)
        )
        return materialize(_summarize_label_sets(label_sets, n_labels))


def _label_sets_per_model(
    documents: DataFrame, models: Sequence[TagModel], *passthrough_cols: str
) -> DataFrame:
    """Return ``model_version, predicted, truth`` for each document and model."""
    truth_by_model = array(
        *(filter_in(split_tags("tags"), model.labels) for model in models)
    )
    return (
        add_predictions_per_model(documents, models)
        .withColumn("truths", truth_by_model.cast("array<array<string>>"))
        .selectExpr(
            *passthrough_cols,
            "truths",
            "posexplode(predictions) AS (model_index, predicted)",
        )
        .withColumn(
            "model_version",
            get(string_array(model.version for model in models), "model_index"),
        )
        .selectExpr(
            *passthrough_cols,
            "model_version",
            "predicted",
            "array_distinct(truths[model_index]) AS truth",
        )
    )


def _summarize_label_sets(
    label_sets: DataFrame, n_labels: Mapping[str, int]
) -> DataFrame:
    totals = (
        label_sets
        # Append a null sentinel tag to compute the question-level counts.
        .selectExpr(
            "*", "explode(array_append(array_union(truth, predicted), NULL)) AS tag"
        )
        .groupBy("model_version", "tag")
        .agg(
            expr(
                "count_if(array_contains(truth, tag) AND array_contains(predicted, tag)) AS tp"
            ),
            expr("count_if(NOT array_contains(truth, tag)) AS fp"),
            expr("count_if(NOT array_contains(predicted, tag)) AS fn"),
            expr("count_if(tag IS NULL) AS n_questions"),
            expr("count_if(tag IS NULL AND sort_array(truth) = predicted) AS n_exact"),
        )
        .selectExpr("*", f"{_F1} AS f1")
        .groupBy("model_version")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tp", "fp", "fn", "f1", "n_questions", "n_exact")
            )
        )
    )
    label_count_schema = {"model_version": "string", "n_labels": "bigint"}
    return (
        create_small_dataframe(
            label_sets.sparkSession, n_labels.items(), label_count_schema
        )
        .join(totals, "model_version", "left")
        .fillna(0)
        .selectExpr(
            "model_version",
            "n_questions",
            "n_labels",
            "try_divide(tp, tp + fp) AS micro_precision",
            "try_divide(tp, tp + fn) AS micro_recall",
            f"{_F1} AS micro_f1",
            "try_divide(f1, n_labels) AS macro_f1",
            "try_divide(fp + fn, n_questions * n_labels) AS hamming_loss",
            "try_divide(n_exact, n_questions) AS exact_match",
        )
    )
