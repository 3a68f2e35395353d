"""Classifier that flags suspect results, trained on historical QC labels."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    PARAMETER_COL,
    known,
    read_master,
    filter_readings,
)
from loamline.codes import QC_SOUND, QC_SUSPECT
from loamline.models import training
from loamline.operators.ordered import mode_by_group
from loamline.session import run_concurrently
from loamline.storage import materialize, resolve_output_dir

FEATURES = ("from_site", "from_all_sites", "is_negative")

_DISPLAY_COLUMNS = (
    "site_name",
    "event_name",
    "year_sampled",
    "parameter_raw",
    "min_value",
    "qc_status",
)

# Lower bounds that guard against log(0) and division by zero variance.
_MIN_MAGNITUDE = 1e-3
_MIN_SPREAD = 0.01

# Weight, in readings, of the global mean when smoothing a site's mean.
_PRIOR_WEIGHT = 0.5

# Features are quantized so that any number of readings aggregates to a few thousand weighted rows.
_STEPS_PER_UNIT = 16


def predict_suspect_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each reading outside the training set from 0 (sound) to 1 (suspect).

    Fits a logistic regression on each reading's deviation from its site mean and the global mean.
    The model and its holdout ROC AUC are saved under ``output_dir``. If the training set lacks
    either sound or suspect results, no model is fitted and every score is 0.5.
    """
    job_dir = resolve_output_dir(spark, "predict_suspect_results", output_dir)
    status = F.col("qc_status")
    is_before_holdout = f"(year_sampled < {training.HOLDOUT_START_YEAR}) IS TRUE"
    examples = (
        build_anomaly_features(read_master(spark, data_dir))
        .withColumn(
            "label", F.when(status == QC_SUSPECT, 1.0).when(status == QC_SOUND, 0.0)
        )
        .withColumn("in_training", F.expr(f"{is_before_holdout} AND label IS NOT NULL"))
    )
    labeled_counts = materialize(
        examples.filter("label IS NOT NULL")
        .groupBy(*FEATURES, "label", "in_training")
        .count()
    )
    train_df = labeled_counts.filter("in_training")
    scoring_df = examples.filter("NOT in_training")
    if not _has_both_labels(train_df):
        return scoring_df.select(*_DISPLAY_COLUMNS, F.lit(0.5).alias("score"))

    regression = LogisticRegression(
        weightCol="count", maxIter=25, regParam=1e-6, tol=1e-4
    )
    model = Pipeline(stages=[training.build_assembler(FEATURES), regression]).fit(
        train_df
    )
    run_concurrently(
        spark,
        lambda: model.save(f"{job_dir}/model"),
        lambda: _report_ranking_metrics(
            model.transform(labeled_counts.filter("NOT in_training")), job_dir
        ),
    )
    return model.transform(scoring_df).select(
        *_DISPLAY_COLUMNS, vector_to_array("probability")[1].alias("score")
    )


def build_anomaly_features(master: DataFrame) -> DataFrame:
    """Return each reading with its ``FEATURES``, derived from measured values only.

    Statistics are grouped by the most frequent standard name for each raw parameter name, so an
    outdated standard name on an individual row has no effect.
    """
    standard_names = mode_by_group(
        known(master, PARAMETER_COL), ["parameter_raw"], PARAMETER_COL
    )
    log_value = F.ln(F.greatest(F.abs("min_value"), F.lit(_MIN_MAGNITUDE)))
    readings = (
        filter_readings(master)
        .select(*_DISPLAY_COLUMNS, log_value.alias("level"))
        .join(materialize(standard_names), "parameter_raw", "left")
        .withColumn(PARAMETER_COL, F.coalesce(PARAMETER_COL, "parameter_raw"))
    )
    series_key = ["site_name", PARAMETER_COL]
    site_stats = materialize(
        readings.groupBy(*series_key).agg(
            F.count("*").alias("n"),
            F.avg("level").alias("mean"),
            F.var_pop("level").alias("var"),
        )
    )
    parameter_stats = site_stats.groupBy(PARAMETER_COL).agg(
        F.expr("sum(n * mean) / sum(n) AS usual"),
        F.expr("try_divide(sum(n * var), sum(n - 1)) AS within"),
        F.expr(
            "sum(n * (var + mean * mean)) / sum(n) - pow(sum(n * mean) / sum(n), 2) AS overall"
        ),
    )

    log_value = F.col("level")
    global_mean = F.col("usual")
    leave_one_out_sum = (
        F.col("n") * F.col("mean") - log_value + _PRIOR_WEIGHT * global_mean
    )
    site_mean = F.coalesce(
        leave_one_out_sum / (F.col("n") - 1 + _PRIOR_WEIGHT), global_mean
    )
    return (
        readings.join(site_stats, series_key, "left")
        .join(materialize(parameter_stats), PARAMETER_COL)
        .select(
            *_DISPLAY_COLUMNS,
            _damped_z_score(log_value - site_mean, "within").alias("from_site"),
            _damped_z_score(log_value - global_mean, "overall").alias("from_all_sites"),
            (F.col("min_value") < 0).cast("double").alias("is_negative"),
        )
    )


def _damped_z_score(deviation: Column, variance_col: str) -> Column:
    """Return quantized ``log1p(z**2)``, so that extreme outliers do not dominate the fit."""
    damped = F.log1p(
        deviation * deviation / F.greatest(variance_col, F.lit(_MIN_SPREAD**2))
    )
    return F.floor(damped * _STEPS_PER_UNIT) / _STEPS_PER_UNIT


def _has_both_labels(examples: DataFrame) -> bool:
    return bool(examples.selectExpr("min(label) < max(label)").first()[0])


def _report_ranking_metrics(holdout_df: DataFrame, job_dir: str) -> None:
    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    auc = evaluator.evaluate(holdout_df) if _has_both_labels(holdout_df) else None
    metrics = holdout_df.agg(
        F.expr("coalesce(sum(count), 0) AS n_held_out"),
        F.expr("coalesce(sum(count) FILTER (WHERE label = 1), 0) AS n_suspect"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    training.report_metrics(metrics, job_dir)
