"""Predict properties that deliveries no longer report, using each visit's routine chemistry.

Any feature may be missing or an extreme outlier. Both jobs save their model and holdout metrics
under ``output_dir``.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    BULK_DENSITY,
    PARAMETER_COL,
    ROUTINE_CHEMISTRY,
    TEXTURE,
    known,
    mean_logarithm,
    filter_positive_readings,
    read_master,
    get_visit_textures,
    with_logarithm,
)
from loamline.models import training
from loamline.operators.ordered import SkewAwareGroups
from loamline.sizing import estimate_task_count
from loamline.storage import materialize, resolve_output_dir

# Floating-point sums vary slightly between runs, so features are rounded for reproducibility.
_FEATURE_DECIMALS = 6

# Fraction of each regression input that is clipped (winsorized) at each tail.
_CLIP_FRACTION = 0.02

# Imputed for missing log features. It is below all real values, so a tree split can isolate it.
_MISSING_SENTINEL = -1000

_MIN_VISITS_PER_TASK = 4_000


def predict_bulk_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the bulk density of every visit outside the training set."""
    master = read_master(spark, data_dir)
    job_dir = resolve_output_dir(spark, "predict_bulk_density", output_dir)
    densities = filter_positive_readings(master, "event_name").filter(
        F.col(PARAMETER_COL) == BULK_DENSITY
    )
    by_visit = SkewAwareGroups.of(
        densities.select("event_name", "reading"), ["event_name"]
    )
    visit_medians = by_visit.medians("reading").rows
    examples = build_visit_examples(
        master, visit_medians.selectExpr("event_name", "lower_median AS observed")
    )
    predictions = training.fit_and_predict(
        examples, ["event_name"], fit_density_curve, job_dir
    )

    train_median = (
        examples.filter("in_training")
        .select(F.percentile_approx("observed", 0.5))
        .scalar()
    )
    holdout_df = predictions.filter("observed IS NOT NULL").withColumn(
        "usual", train_median
    )
    metrics = holdout_df.selectExpr(
        "count(*) AS n_held_out",
        "percentile_approx(abs(predicted - observed), 0.5) AS median_error",
        "percentile_approx(abs(usual - observed), 0.5) AS baseline_median_error",
    )
    training.report_metrics(metrics, job_dir)
    return predictions


def predict_texture_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the texture class of every visit outside the training set."""
    master = read_master(spark, data_dir)
    job_dir = resolve_output_dir(spark, "predict_texture_class", output_dir)
    examples = build_visit_examples(
        master, get_visit_textures(master).withColumnRenamed(TEXTURE, "observed")
    )
    predictions = training.fit_and_predict(
        examples, ["event_name"], fit_texture_forest, job_dir
    )
    training.report_accuracy(
        predictions, training.get_majority_class(examples), job_dir
    )
    return predictions


def build_visit_examples(master: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per visit with chemistry features, ``observed`` and ``in_training``."""
    features = (
        F.round(mean_logarithm(name), _FEATURE_DECIMALS).alias(name)
        for name in ROUTINE_CHEMISTRY
    )
    in_training = (
        f"(year < {training.HOLDOUT_START_YEAR}) IS TRUE AND observed IS NOT NULL"
    )
    return materialize(
        with_logarithm(known(master, "event_name"))
        .groupBy("event_name")
        .agg(F.min("year_sampled").alias("year"), *features)
        .join(labels, "event_name", "left")
        .withColumn("in_training", F.expr(in_training))
    )


def fit_density_curve(visits: DataFrame) -> PipelineModel:
    """Fit a single-pass least-squares regression of log density on each feature and its square.

    Features, labels and predictions are clipped to quantiles of the training set. Missing
    features are imputed with the training median.
    """
    probabilities = [_CLIP_FRACTION, 0.5, 1 - _CLIP_FRACTION]
    *feature_quantiles, (min_density, _, max_density) = visits.select(
        *(
            F.percentile_approx(name, probabilities)
            for name in (*ROUTINE_CHEMISTRY, "observed")
        )
    ).first()
    terms = {}
    for name, quantiles in zip(ROUTINE_CHEMISTRY, feature_quantiles):
        low, median, high = quantiles or (0.0, 0.0, 0.0)
        centred = (
            _clip_expr(f"coalesce({name}, {median}D)", low, high) + f" - {median}D"
        )
        terms |= {f"{name}_centred": centred, f"{name}_squared": f"pow({centred}, 2)"}

    label = F.expr(f"ln({_clip_expr('observed', min_density, max_density)})")
    stages = [
        _build_sql_transformer(terms),
        training.build_assembler(terms),
        LinearRegression(
            solver="normal", regParam=1e-4 if min_density < max_density else 0.0
        ),
        _build_sql_transformer(
            {"predicted": _clip_expr("exp(prediction)", min_density, max_density)}
        ),
    ]
    return Pipeline(stages=stages).fit(visits.withColumn("label", label))


def fit_texture_forest(visits: DataFrame) -> PipelineModel:
    """Fit a random forest, partitioning and sorting by visit so that input order has no effect."""
    n_tasks = estimate_task_count(visits, visits.count(), _MIN_VISITS_PER_TASK)
    indexer = StringIndexer(
        inputCol="observed", outputCol="label", handleInvalid="keep"
    )
    indexer_model = indexer.fit(visits)
    imputed = {
        f"{name}_filled": f"coalesce({name}, {_MISSING_SENTINEL})"
        for name in ROUTINE_CHEMISTRY
    }
    stages = [
        _build_sql_transformer(imputed),
        training.build_assembler(imputed),
        RandomForestClassifier(numTrees=20, maxDepth=8, seed=training.SEED),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    sorted_visits = visits.repartition(n_tasks, "event_name").sortWithinPartitions(
        "event_name"
    )
    return Pipeline(stages=stages).fit(indexer_model.transform(sorted_visits))


def _clip_expr(expr: str, low: float, high: float) -> str:
    return f"least(greatest({expr}, {low}D), {high}D)"


def _build_sql_transformer(column_exprs: dict[str, str]) -> SQLTransformer:
    """Wrap SQL expressions in a pipeline stage so that they are saved with the model."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
