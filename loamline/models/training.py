"""Shared helpers for training, saving and evaluating models in the prediction jobs."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.operators.ordered import mode_by_group
from loamline.session import run_concurrently
from loamline.storage import materialize

log = logging.getLogger(__name__)

# Models are trained on earlier years and evaluated on this year onwards.
HOLDOUT_START_YEAR = 2023

SEED = 17


def fit_and_predict(
    examples: DataFrame,
    key_cols: Sequence[str],
    fit_fn: Callable[[DataFrame], PipelineModel],
    job_dir: str,
) -> DataFrame:
    """Fit on the rows marked ``in_training`` and save the model to ``<job_dir>/model``.

    Returns ``key_cols``, ``observed`` and ``predicted`` for the remaining rows. If the training
    set is empty, ``predicted`` is null.
    """
    train_df = examples.filter("in_training")
    scoring_df = examples.filter("NOT in_training")
    if train_df.isEmpty():
        log.warning("nothing to train on; no model is saved in %s", job_dir)
        null_prediction = F.lit(None).cast(scoring_df.schema["observed"].dataType)
        return scoring_df.select(
            *key_cols, "observed", null_prediction.alias("predicted")
        )

    model = fit_fn(train_df)
    predictions, _ = run_concurrently(
        examples.sparkSession,
        partial(
            materialize,
            model.transform(scoring_df).select(*key_cols, "observed", "predicted"),
        ),
        partial(model.save, f"{job_dir}/model"),
    )
    return predictions


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def get_majority_class(examples: DataFrame) -> str | None:
    """Return the most frequent ``observed`` class in the training set, or None if it is empty."""
    return (
        mode_by_group(examples.filter("in_training"), [], "observed").first().observed
    )


def report_accuracy(
    predictions: DataFrame, baseline_class: str | None, job_dir: str
) -> None:
    """Report holdout accuracy for the model and for always predicting ``baseline_class``."""
    metrics = predictions.filter("observed IS NOT NULL").agg(
        F.expr("count(*) AS n_held_out"),
        F.expr("avg(int(predicted = observed)) AS accuracy"),
        F.avg((F.col("observed") == baseline_class).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_metrics(metrics, job_dir)


def report_metrics(metrics: DataFrame, job_dir: str) -> None:
    """Write a single row of holdout metrics to ``<job_dir>/evaluation`` as JSON and log it."""
    path = f"{job_dir}/evaluation"
    metrics.write.json(path, ignoreNullFields=False)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "held-out scores in %s: %s",
            path,
            metrics.sparkSession.read.text(path).first()[0],
        )
