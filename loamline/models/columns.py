"""Predict which parameter a sheet column holds from its values alone.

Each value is converted to a *token*: the magnitude bin and number of decimal places for a number,
and the normalized text otherwise. Each column is treated as a bag of tokens and classified with
naive Bayes. The model is a table of counts, so training is one aggregation and prediction one join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.text import fold_case_and_spaces
from loamline.functions.values import parse_decimal
from loamline.models import training
from loamline.operators.cells import unpivot
from loamline.operators.joins import materialize_unless_small
from loamline.plans import intake
from loamline.session import run_concurrently
from loamline.sinks.publishing import publish
from loamline.sources.tables import Tables
from loamline.storage import materialize, resolve_output_dir

# Deliveries received on or after this date form the holdout set.
HOLDOUT_START_DATE = "2025-06-01"

MODEL_SCHEMA = {"label": "string", "token": "string", "n_seen": "bigint"}

# Each magnitude bin spans 0.25 on the natural log scale, or 28%. Zero falls in the lowest bin.
BINS_PER_LOG_UNIT = 4
MIN_MAGNITUDE = 1e-4

# Additive smoothing: the pseudocount for every (label, token) pair, including unseen ones.
SMOOTHING = 0.05

_COLUMN_KEY = ["delivery_id", "block_no", "column_no"]

# Log-likelihoods are summed in fixed point so that summation order cannot flip a close prediction.
_FIXED_POINT_SCALE = 1_000_000


def recognize_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted and declared parameter of each holdout or unmapped column.

    The model is trained on the parameter names declared by the layouts of earlier deliveries. It
    is saved under ``output_dir`` along with its holdout accuracy.
    """
    tables = Tables(spark, data_dir)
    model_dir = resolve_output_dir(spark, "recognize_columns", output_dir)
    declared_labels = tables.crosswalk.groupBy(
        F.col("parameter_native").alias("parameter_raw")
    ).agg(F.min("parameter_dataset").alias("observed"))
    delivery_splits = tables.deliveries.selectExpr(
        "delivery_id", f"received_at < TIMESTAMP_NTZ '{HOLDOUT_START_DATE}' AS is_early"
    )
    token_counts = materialize(
        unpivot(intake.block_lines(tables).join(delivery_splits, "delivery_id"))
        .groupBy(
            *_COLUMN_KEY,
            "parameter_raw",
            "is_early",
            tokenize_value(F.col("raw_value")).alias("token"),
        )
        .count()
        .join(materialize_unless_small(declared_labels), "parameter_raw", "left")
        .withColumn("in_training", F.expr("is_early AND observed IS NOT NULL"))
    )
    columns = token_counts.groupBy(*_COLUMN_KEY, "observed", "in_training").agg(
        F.sum("count").alias("n_values")
    )

    model, columns = run_concurrently(
        spark,
        lambda: publish(
            count_tokens(token_counts.filter("in_training")),
            model_dir,
            "model",
            MODEL_SCHEMA,
        ),
        lambda: materialize(columns),
    )
    majority_class = training.get_majority_class(columns)
    columns_to_predict = columns.filter("NOT in_training")
    predicted_labels = predict_labels(
        token_counts.filter("NOT in_training"), columns_to_predict, model
    )
    predictions = materialize(
        columns_to_predict.join(predicted_labels, _COLUMN_KEY, "left").select(
            *_COLUMN_KEY,
            "observed",
            F.coalesce("label", F.lit(majority_class)).alias("predicted"),
        )
    )
    training.report_accuracy(predictions, majority_class, model_dir)
    return predictions.withColumnRenamed("observed", "declared")


def tokenize_value(text: Column) -> Column:
    """Convert a value to a token, e.g. ``6.5`` to ``7:1`` and ``Sandy Loam`` to ``sandyloam``."""
    magnitude_bin = F.floor(
        F.ln(F.abs(parse_decimal(text)) + MIN_MAGNITUDE) * BINS_PER_LOG_UNIT
    )
    n_decimals = F.length(F.split_part(text, F.lit("."), F.lit(2)))
    numeric_token = F.concat(
        magnitude_bin.cast("string"), F.lit(":"), n_decimals.cast("string")
    )
    return F.coalesce(numeric_token, fold_case_and_spaces(text))


def count_tokens(token_counts: DataFrame) -> DataFrame:
    """Train the model by summing token counts per label. The result matches ``MODEL_SCHEMA``."""
    by_label = token_counts.groupBy(F.col("observed").alias("label"), "token")
    return by_label.agg(F.sum("count").alias("n_seen"))


def predict_labels(
    token_counts: DataFrame, columns: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the most likely ``label`` for each column with at least one token seen in training.

    Every value is first scored with the label's log-probability for an unseen token (``cost``),
    and seen tokens then add a correction (``gain``). This keeps the join sparse and avoids a cross
    join of tokens and labels.
    """
    vocab_size = model.select(F.count_distinct("token")).scalar()
    unseen_prob = SMOOTHING / (F.col("n_seen") + vocab_size * SMOOTHING)
    costs = (
        model.groupBy("label")
        .agg(F.sum("n_seen").alias("n_seen"))
        .select("label", F.floor(-F.ln(unseen_prob) * _FIXED_POINT_SCALE).alias("cost"))
    )
    gains = model.withColumn(
        "gain", F.floor(F.log1p(F.col("n_seen") / SMOOTHING) * _FIXED_POINT_SCALE)
    )
    return (
        token_counts.join(gains, "token")
        .groupBy(*_COLUMN_KEY, "label")
        .agg(F.expr("sum(count * gain) AS gain"))
        .join(materialize_unless_small(costs), "label")
        .join(columns, _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(F.expr("min(struct(n_values * cost - gain, label)).label AS label"))
    )
