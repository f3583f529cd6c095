"""Document quality classification using co-training.

One logistic model uses only a document's content and another only its metadata. In each round both score all
unlabelled documents, and each model's confident predictions become pseudo-labels for the other. Each model is
calibrated on held-out true labels, so an uninformative view is never confident and contributes little to the
final score. See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exp,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tablewash.llm.execution import make_arrow_udf
from tablewash.llm.fitting import (
    Calibration,
    sample_per_group,
    calibrate,
    fit_logistic,
    join_sample_values,
    get_valid_labels,
)
from tablewash.llm.quality_features import (
    content_matrix,
    content_view,
    metadata_matrix,
    metadata_view,
)
from tablewash.operators.skew import lookup_join, materialize
from tablewash.workspace import store

_FEATURE_BUILDERS = {"content": content_matrix, "metadata": metadata_matrix}
_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}
_RIDGE_PENALTIES = {"content": 0.1, "metadata": 3.0}
_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Each view trains on at most ``per_label`` labelled documents per class, plus at most ``per_exchange``
    additional pseudo-labelled documents per class per round. A prediction becomes a pseudo-label if its
    calibrated probability, under a uniform prior, is at least ``confidence``.
    """

    per_label: int = 3000
    n_exchanges: int = 2
    per_exchange: int = 500
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class ViewModel:
    """The calibrated model for one view, and the number of pseudo-labelled rows it was trained on."""

    view: str
    coefficients: np.ndarray
    calibration: Calibration
    n_taught: int

    def evidence(self) -> Column:
        """Return the log-likelihood ratio for good quality from this view's field in the ``views`` column."""

        def score_batch(values: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    _logits(_FEATURE_BUILDERS[self.view](values), self.coefficients)
                )
            )

        return make_arrow_udf(score_batch, "double")(f"views.{self.view}")


@dataclass(frozen=True)
class QualityModel:
    """Both views' models and the prior log-odds of good quality."""

    models: Mapping[str, ViewModel]
    prior: float

    def with_scores(self, views_df: DataFrame) -> DataFrame:
        """Replace ``views`` with per-view probabilities and a ``score`` from their summed log-likelihood ratios."""

        def to_probability(log_ratio: Column) -> Column:
            return 1 / (1 + exp(-log_ratio - self.prior))

        scores = {f"{view}_score": to_probability(col(view)) for view in self.models}
        scores["score"] = to_probability(col("content") + col("metadata"))
        return (
            _with_evidence(views_df, self.models)
            .withColumns(scores)
            .drop("views", *self.models)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Score all documents from their ``text`` and ``metadata_cols``, reading the texts once.

    ``labels`` (``doc_id``, ``label``) marks some documents as good (1) or bad (0); null, conflicting and
    unmatched labels are ignored. Returns ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and
    ``predicted`` (1 if the score is at least 0.5).

    Null text is treated as empty and null metadata as its own category. Every row is scored, including
    duplicates and those with null ids, and empty input yields empty output. If either class is missing, the
    score is the prior (0.5 with no labels). Texts are never truncated, and other columns are ignored regardless
    of name.
    """
    views_df = store(docs.select("doc_id", _build_views(docs, metadata_cols)))
    scored = co_train(views_df, labels, config).with_scores(views_df)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the rows that ``score_quality`` scores at 0.5 or higher, preserving all columns."""
    # Ids may be null or duplicated, so the join key includes a hash of all scoring inputs.
    join_key = xxhash64("doc_id", "text", metadata_view(docs, metadata_cols)).alias(
        "key"
    )
    views_df = store(docs.select("doc_id", join_key, _build_views(docs, metadata_cols)))
    scored = co_train(views_df, labels, config).with_scores(views_df)
    rejected = materialize(
        scored.where("score < 0.5").select("doc_id", "key").distinct()
    )
    keyed = docs.select("doc_id", join_key, struct("*").alias("row"))
    return lookup_join(
        keyed, rejected, ["doc_id", "key"], "anti", match_nulls=True
    ).select("row.*")


def co_train(
    views_df: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit both view models on a materialized table of ``doc_id`` and ``views``."""
    ids = views_df.select("doc_id").where("doc_id IS NOT NULL").distinct()
    valid_labels = materialize(
        get_valid_labels(labels).join(ids, "doc_id", "semi"),
        "count_if(label = 1) AS n_good",
    )
    labelled = _collect_examples(
        views_df,
        sample_per_group(valid_labels.table, ["label"], config.per_label, config.seed),
    )
    unlabelled = lookup_join(
        views_df.where("doc_id IS NOT NULL"), valid_labels, ["doc_id"], "anti"
    )

    pseudo_labelled = dict.fromkeys(_FEATURE_BUILDERS, labelled[:0])
    models = {
        view: _fit_view(view, labelled, pseudo_labelled[view])
        for view in _FEATURE_BUILDERS
    }
    for round_num in range(1, config.n_exchanges + 1):
        candidates = _select_pseudo_labels(
            _with_evidence(unlabelled, models), config.confidence
        )
        # Resample pseudo-labels each round with a growing budget, so early mistakes can be corrected.
        sampled = _collect_examples(
            views_df,
            sample_per_group(
                candidates, ["pupil", "label"], round_num * config.per_exchange
            ),
        )
        pseudo_labelled = {
            view: sampled.filter(pc.field("pupil") == view).select(
                labelled.column_names
            )
            for view in models
        }
        models = {
            view: _fit_view(view, labelled, pseudo_labelled[view]) for view in models
        }
    n_good = valid_labels.figures["n_good"]
    return QualityModel(
        models, float(np.log((n_good + 1) / (valid_labels.n_rows - n_good + 1)))
    )


def _build_views(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    views = content_view("text").alias("content"), metadata_view(
        docs, metadata_cols
    ).alias("metadata")
    return struct(*views).alias("views")


def _with_evidence(views_df: DataFrame, models: Mapping[str, ViewModel]) -> DataFrame:
    return views_df.withColumns(
        {view: model.evidence() for view, model in models.items()}
    )


def _select_pseudo_labels(scored: DataFrame, confidence: float) -> DataFrame:
    """Return confident predictions as ``doc_id``, ``pupil`` (the student view to train) and ``label``."""
    min_log_odds = float(np.log(confidence / (1 - confidence)))
    pseudo_labels = [
        when(
            F.abs(teacher) >= min_log_odds,
            struct(
                lit(student).alias("pupil"),
                (col(teacher) > 0).cast("int").alias("label"),
            ),
        )
        for teacher, student in _STUDENT_VIEW.items()
    ]
    return scored.select(
        "doc_id", inline(array_compact(array(*pseudo_labels)))
    ).distinct()


def _collect_examples(views_df: DataFrame, sample: DataFrame) -> pa.Table:
    examples = join_sample_values(views_df, sample, "views").select(
        *sample.columns, "views.*"
    )
    return examples.toArrow().sort_by([("label", "ascending"), ("doc_id", "ascending")])


def _fit_view(view: str, labelled: pa.Table, pseudo_labelled: pa.Table) -> ViewModel:
    """Fit one view on labelled and pseudo-labelled rows, calibrating on out-of-fold scores of the labelled ones."""
    examples = pa.concat_tables([labelled, pseudo_labelled], promote_options="default")
    features = _FEATURE_BUILDERS[view](examples[view].combine_chunks())
    labels = examples["label"].to_numpy()
    fold_ids = np.append(
        np.arange(len(labelled)) % _FOLDS, np.full(len(pseudo_labelled), -1)
    )

    def fit(mask: np.ndarray) -> np.ndarray:
        return fit_logistic(
            features[mask], labels[mask], np.ones(mask.sum()), _RIDGE_PENALTIES[view]
        )

    scores = np.zeros(len(examples))
    for fold in range(_FOLDS):
        scores[fold_ids == fold] = _logits(
            features[fold_ids == fold], fit(fold_ids != fold)
        )
    calibration = calibrate(scores[fold_ids >= 0], labels[fold_ids >= 0])
    return ViewModel(
        view, fit(np.ones(len(examples), bool)), calibration, len(pseudo_labelled)
    )


def _logits(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return features @ coefficients[:-1] + coefficients[-1]
