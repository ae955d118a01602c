"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The feature lexicon is learned from the same labels as the trees. To avoid target leakage, each
example's features are computed with an out-of-fold lexicon. Likewise, the calibration is fitted
only on out-of-fold margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tagloom.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    split_batches,
    sorted_distinct,
)
from tagloom.llm.boosting import BoostedTrees, IsotonicCurve, sigmoid
from tagloom.llm.labels import labelled_sample
from tagloom.llm.tables import apply_text_udf, share
from tagloom.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    hash_terms,
    toxicity_features,
    deobfuscate_words,
)
from tagloom.sources.scratch import materialize, temporary_folder

N_FOLDS = 5

# Priors for the term weights: few terms are abusive, and those that are appear mostly in toxic
# documents.
_ABUSIVE_TERM_PRIOR = 1e-3
_TOXIC_GIVEN_ABUSIVE = 0.95
_MIN_WEIGHT = 0.1


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the training documents and ``max_terms`` the lexicon size."""

    max_examples: int = 20_000
    max_terms: int = 50_000
    n_trees: int = 40
    depth: int = 3
    learning_rate: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(toxicity_features(texts, self.lexicon))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents that ``labels`` marks 1 (toxic) or 0.

    Term statistics and features are computed on the executors. No text is collected to the driver.
    """
    with temporary_folder(docs.sparkSession, "toxicity") as folder:
        sample = labelled_sample(docs, labels, column, settings.max_examples)
        # Deduplicate texts, otherwise every rare word in a repeated text would look abusive.
        sample = (
            sample.select("text", "label")
            .distinct()
            .withColumn("key", xxhash64("text"))
        )
        sample = materialize(
            sample.withColumn("fold", pmod("key", lit(N_FOLDS))), folder
        )
        lexicon, out_of_fold_lexicons = _fit_lexicons(sample, settings.max_terms)
        examples = (
            _extract_features(sample, out_of_fold_lexicons)
            .toArrow()
            .sort_by([("key", "ascending"), ("label", "ascending")])
        )

    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    targets = examples["label"].to_numpy()
    folds = examples["fold"].to_numpy()

    def fit_trees(subset: np.ndarray | slice) -> BoostedTrees:
        return BoostedTrees.fit(
            features[subset],
            targets[subset],
            settings.n_trees,
            settings.depth,
            settings.learning_rate,
        )

    margins = np.zeros(len(features))
    for fold in range(N_FOLDS):
        margins[folds == fold] = fit_trees(folds != fold).margins(
            features[folds == fold]
        )
    return ToxicityModel(
        lexicon, fit_trees(slice(None)), IsotonicCurve.fit(margins, targets)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add the probability that each document's full ``text`` is toxic, without a shuffle.

    The score depends only on the text, so null ids and duplicate rows do not affect it. Null or
    empty text yields all-zero features, and a model fitted on no examples scores 0.5. An existing
    column called ``name`` is replaced; other columns pass through.
    """
    broadcast_model = share(docs.sparkSession, model)
    return docs.withColumn(
        name,
        apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
        ),
    )


def _fit_lexicons(sample: DataFrame, max_terms: int) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on the full sample, plus one out-of-fold lexicon per fold."""
    n_bytes = octet_length("text")
    toxic_bytes, total_bytes = sample.agg(
        F.sum(n_bytes * col("label")), F.sum(n_bytes)
    ).first()
    toxic_fraction = min(
        ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2), _TOXIC_GIVEN_ABUSIVE
    )
    log_likelihood_ratios = np.log(
        [
            (1 - _TOXIC_GIVEN_ABUSIVE) / (1 - toxic_fraction),
            _TOXIC_GIVEN_ABUSIVE / toxic_fraction,
        ]
    )

    def score_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _compute_term_log_odds(batch, log_likelihood_ratios)

    fold_sums = [F.sum(col("evidence")[fold]) for fold in range(N_FOLDS)]
    totals = sample.mapInArrow(
        score_terms, "term long, evidence array<double>"
    ).groupBy("term")
    totals = totals.agg(
        array(*fold_sums).alias("by_fold"), sum(fold_sums).alias("total")
    )

    # Keep a term if it reaches the minimum weight in at least one lexicon.
    max_log_odds = F.round(col("total") - least(array_min("by_fold"), lit(0.0)), 6)
    log_prior = np.log(_ABUSIVE_TERM_PRIOR)
    candidates = (
        totals.filter(max_log_odds + log_prior >= np.log(_MIN_WEIGHT))
        .orderBy(max_log_odds.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = candidates["term"].to_numpy()
    fold_log_odds = (
        candidates["by_fold"].combine_chunks().flatten().to_numpy().reshape(-1, N_FOLDS)
    )

    def build_lexicon(log_odds: np.ndarray) -> Lexicon:
        weights = sigmoid(log_prior + log_odds.round(6))
        return Lexicon(terms[weights >= _MIN_WEIGHT], weights[weights >= _MIN_WEIGHT])

    return build_lexicon(fold_log_odds.sum(axis=1)), [
        build_lexicon(fold_log_odds.sum(axis=1) - held_out)
        for held_out in fold_log_odds.T
    ]


def _compute_term_log_odds(
    batch: pa.RecordBatch, log_likelihood_ratios: np.ndarray
) -> pa.RecordBatch:
    """Sum, per term and fold, each containing document's contribution to the log-odds that the term is abusive."""
    words, _ = deobfuscate_words(batch["text"])
    terms = hash_terms(words)
    encoded = pa.array(terms[terms != 0]).dictionary_encode()
    text_ids = np.broadcast_to(offsets_to_segment_ids(words.offsets), terms.shape)[
        terms != 0
    ]
    term_idx, text_idx = np.divmod(
        sorted_distinct(encoded.indices.to_numpy() * np.int64(len(batch)) + text_ids),
        len(batch),
    )

    bins = term_idx * N_FOLDS + batch["fold"].to_numpy()[text_idx]
    sums = np.bincount(
        bins,
        log_likelihood_ratios[batch["label"].to_numpy()[text_idx]],
        len(encoded.dictionary) * N_FOLDS,
    )
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "evidence": _matrix_to_list_array(sums.reshape(-1, N_FOLDS)),
        }
    )


def _extract_features(sample: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold, lexicon in enumerate(lexicons):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = _matrix_to_list_array(
                    toxicity_features(fold_batch["text"], lexicon)
                )
                yield fold_batch.select(["key", "label", "fold"]).append_column(
                    "features", features
                )

    return sample.mapInArrow(
        featurize, "key long, label int, fold long, features array<double>"
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(
        matrix.astype(np.float64).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
