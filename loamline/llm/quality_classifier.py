"""Score document quality from a small labelled set using co-training.

Follows Blum and Mitchell (1998). Spark extracts features for all documents and scores them in every
round. Only the bounded samples used to fit the models are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import (
    anti_join_by_id,
    deduplicate_by_id,
    store,
    materialize_with_cleanup,
    select_texts,
    resolve_labels,
)
from loamline.llm.fitting import bounded_sample
from loamline.llm.quality_views import (
    FEATURES_SCHEMA,
    VIEWS,
    FeatureView,
    ViewModel,
    extract_features,
    fit_logistic,
)

# Hold out every Nth labelled document to calibrate and combine the views.
HOLDOUT_INTERVAL = 4

# The two views are highly correlated, so a small holdout set only weakly constrains their weights.
_SHRINKAGE_PENALTY = 5.0

# Learning about words absent from the labelled data cannot lower the holdout loss. A round is
# therefore allowed to increase it by less than the log loss of guessing one label at random.
_LOSS_TOLERANCE = np.log(2)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Training and scoring settings for the quality classifier.

    The models are fitted on at most ``max_labelled`` labelled documents. In each of the ``rounds``,
    unlabelled documents that one view predicts with at least ``confidence`` are resampled as
    pseudo-labels for the other view, and the sample grows by ``pseudo_labels_per_round``. A round's
    models are discarded if they increase the holdout loss beyond a small tolerance. Each sample is
    capped at ``max_sample_bytes`` of features. Documents scoring below ``min_score`` are rejected.
    """

    rounds: int = 3
    confidence: float = 0.9
    pseudo_labels_per_round: int = 1000
    max_labelled: int = 20_000
    max_sample_bytes: int = 32 * 2**20
    min_score: float = 0.5

    def __post_init__(self) -> None:
        if not 0.5 < self.confidence < 1:
            raise ValueError("confidence must lie between 0.5 and 1")


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Estimate the probability that each document is good, from ``labels`` (``doc_id``, ``good``).

    Returns one row per document: ``doc_id``, each view's calibrated probability (``content_score``
    and ``metadata_score``), the combined ``score``, and ``kept``, which is true for scores of at least
    ``min_score``. Null texts and texts without words score 0, and long texts are not truncated. A
    null ``lang`` or ``source`` is its own category, and a null ``n_chars`` defaults to the text
    length. Training needs at least two good and two bad labels; otherwise, texts with words get null
    scores and are kept. See the package docstring for null and duplicate IDs, extra columns and
    empty tables.
    """
    corpus = select_texts(docs, "lang", "source", "n_chars")
    features = store(arrays.map_text_batches(corpus, extract_features, FEATURES_SCHEMA))
    labels = store(resolve_labels(labels))
    labelled = (
        features.filter("n_words > 0")
        .select("doc_id", "n_bytes")
        .join(labels, "doc_id")
    )
    training, holdout = _split_holdout(
        _collect_sample_features(
            features, labelled, F.xxhash64("doc_id"), settings.max_labelled, settings
        )
    )
    if len(holdout["good"].unique()) < 2:
        null_log_odds = F.lit(None).cast("double")
        predictions = features.withColumns(
            dict.fromkeys((*VIEWS, "combined"), null_log_odds)
        )
    else:
        predictions = _co_train(features, labels, training, holdout, settings)

    def to_probability(log_odds_col: str) -> Column:
        return F.expr(f"if(n_words = 0, 0D, 1 / (1 + exp(-{log_odds_col})))")

    view_scores = [to_probability(view).alias(f"{view}_score") for view in VIEWS]
    scored = predictions.select(
        "doc_id", *view_scores, to_probability("combined").alias("score")
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("score") >= settings.min_score, F.lit(True))
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Drop the documents that ``score_quality`` rejects, preserving all columns."""
    docs = deduplicate_by_id(docs)

    def find_rejected_ids() -> DataFrame:
        return score_quality(docs, labels, settings).filter("NOT kept").select("doc_id")

    return anti_join_by_id(
        docs, materialize_with_cleanup(docs.sparkSession, find_rejected_ids)
    )


def _co_train(
    features: DataFrame,
    labels: DataFrame,
    training: pa.Table,
    holdout: pa.Table,
    settings: CoTrainingConfig,
) -> DataFrame:
    """Co-train the view models and return each document's per-view and ``combined`` log-odds."""
    holdout_labels = arrays.as_numpy(holdout["good"])

    def fit_view(view: str, pseudo_labelled: pa.Table) -> ViewModel:
        rows = pa.concat_tables([training, pseudo_labelled], promote_options="default")
        model = ViewModel.fit(FeatureView.of(rows, view), arrays.as_numpy(rows["good"]))
        return model.calibrated(FeatureView.of(holdout, view), holdout_labels)

    def fit_ensemble(models: dict[str, ViewModel]) -> tuple[np.ndarray, float]:
        """Fit the view weights and intercept, and return them with their holdout log loss."""
        view_log_odds = [
            models[view].log_odds(FeatureView.of(holdout, view)) for view in VIEWS
        ]
        design_matrix = np.column_stack([*view_log_odds, np.ones(len(holdout_labels))])
        weights = fit_logistic(
            design_matrix, holdout_labels, np.array([0.5, 0.5, 0.0]), _SHRINKAGE_PENALTY
        )
        return (
            weights,
            np.logaddexp(
                0, np.where(holdout_labels, -1, 1) * (design_matrix @ weights)
            ).sum(),
        )

    models = {view: fit_view(view, training[:0]) for view in VIEWS}
    for round_num in range(1, settings.rounds + 1):
        unlabelled = anti_join_by_id(
            _predict_log_odds(features.filter("n_words > 0"), models), labels
        )
        pseudo_labelled = _collect_sample_features(
            features,
            _confident_opinions(unlabelled, settings.confidence),
            F.xxhash64("doc_id", "teacher"),
            round_num * settings.pseudo_labels_per_round,
            settings,
        ).sort_by("doc_id")
        candidate_models = {
            view: fit_view(view, pseudo_labelled.filter(pc.field("teacher") != view))
            for view in VIEWS
        }
        if (
            fit_ensemble(candidate_models)[1]
            < fit_ensemble(models)[1] + _LOSS_TOLERANCE
        ):
            models = candidate_models

    *weights, intercept = fit_ensemble(models)[0].tolist()
    combined = (
        sum(weight * F.col(view) for view, weight in zip(VIEWS, weights)) + intercept
    )
    return _predict_log_odds(features, models).withColumn("combined", combined)


def _confident_opinions(judged: DataFrame, confidence: float) -> DataFrame:
    """Return a ``good`` pseudo-label for each document and ``teacher`` view that meets ``confidence``.

    A prediction is skipped if the other view disagrees with equal or higher confidence.
    """
    return (
        judged.withColumn("summed", sum(map(F.col, VIEWS)))
        .unpivot(["doc_id", "n_bytes", "summed"], list(VIEWS), "teacher", "log_odds")
        .filter(F.abs("log_odds") >= float(np.log(confidence / (1 - confidence))))
        .filter("log_odds * summed > 0")
        .selectExpr("doc_id", "n_bytes", "teacher", "log_odds > 0 AS good")
    )


def _collect_sample_features(
    features: DataFrame,
    candidates: DataFrame,
    sort_key: Column,
    max_rows: int,
    settings: CoTrainingConfig,
) -> pa.Table:
    """Collect the features for a bounded sample of ``candidates`` to the driver."""
    sampled = bounded_sample(candidates, sort_key, max_rows, settings.max_sample_bytes)
    return features.join(sampled, "doc_id").toArrow()


def _split_holdout(sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split the sample into stratified training and holdout sets, each ordered by ID.

    A class with at least two rows appears in both sets.
    """
    sort_indices = np.argsort(arrays.as_numpy(sample["doc_id"]))
    is_good = arrays.as_numpy(sample["good"])[sort_indices]
    is_holdout = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % HOLDOUT_INTERVAL
        == 2
    )
    ordered = sample.take(
        np.append(sort_indices[~is_holdout], sort_indices[is_holdout])
    )
    pa.default_memory_pool().release_unused()
    n_training = np.count_nonzero(~is_holdout)
    return ordered[:n_training], ordered[n_training:]


def _predict_log_odds(features: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    schema = (
        "doc_id bigint, n_words bigint, n_bytes bigint, content double, metadata double"
    )
    return features.mapInArrow(partial(_apply_models, models), schema)


def _apply_models(
    models: dict[str, ViewModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_columns = {
            name: batch[name] for name in ("doc_id", "n_words", "n_bytes")
        }
        log_odds = {
            view: models[view].log_odds(FeatureView.of(pa.table(batch), view))
            for view in VIEWS
        }
        yield pa.record_batch(passthrough_columns | log_odds)
