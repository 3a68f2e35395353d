"""Jobs that compute laboratory quality and turnaround metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.codes import NOT_APPLICABLE
from loamline.operators import cells
from loamline.operators.ordered import exact_percentiles
from loamline.operators.samples import SAMPLE_KEY
from loamline.plans import intake
from loamline.sources.tables import Tables
from loamline.storage import materialize

FREQUENT_PERCENT = 1


def rerun_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of samples that a laboratory ran under several lab IDs."""
    result_key = [*SAMPLE_KEY, "parameter_raw"]
    cell_position = F.shiftleft(F.col("row_no").cast("bigint"), 32) + F.col("column_no")
    lines = materialize(intake.block_lines(Tables(spark, data_dir)))
    rerun_samples = materialize(
        lines.groupBy(*SAMPLE_KEY)
        .agg(F.count_distinct("lab_id").alias("n"))
        .filter("n > 1")
    )
    runs = (
        cells.clean_cells(
            cells.unpivot(lines.join(rerun_samples, SAMPLE_KEY, "left_semi"))
        )
        .filter(F.col("numeric_value") != NOT_APPLICABLE)
        .dropna(subset=[*result_key, "lab_id"])
        .groupBy(*result_key, "lab_id")
        .agg(F.min_by("numeric_value", cell_position).alias("value"))
    )
    low, high = F.col("low"), F.col("high")
    percent_difference = F.try_divide(200 * (high - low), F.abs(high) + F.abs(low))
    return (
        runs.groupBy(*result_key)
        .agg(
            F.count("*").alias("n_runs"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .filter("n_runs > 1")
        .withColumn("percent_difference", F.coalesce(percent_difference, F.lit(0.0)))
    )


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from field visit to first report, per laboratory and year."""
    tables = Tables(spark, data_dir)
    tables = tables.replace(deliveries=tables.deliveries.filter("replaces_id IS NULL"))
    turnaround_times = (
        intake.get_matched_samples(tables, intake.get_block_ids(tables))
        .filter("start_date IS NOT NULL")
        .groupBy(*SAMPLE_KEY)
        .agg(F.min("start_date").cast("date").alias("visited_on"))
        .join(tables.deliveries, "delivery_id")
        .select(
            "lab_name",
            F.year("received_at").alias("year_received"),
            F.datediff(F.col("received_at").cast("date"), "visited_on").alias("days"),
        )
    )
    summary = exact_percentiles(
        turnaround_times,
        ["lab_name", "year_received"],
        "days",
        median_days=50,
        p90_days=90,
        max_days=100,
    )
    return summary.withColumnRenamed("n_values", "n_samples")


def frequent_rejected_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that account for at least 1% of rejections, as candidate no-data markers.

    Non-detects are excluded. Map-side partial aggregation makes exact counts affordable.
    """
    counts = materialize(
        cells.clean_cells(cells.unpivot(intake.block_lines(Tables(spark, data_dir))))
        .filter((F.col("outcome") == cells.REJECTED) & ~F.col("non_detect"))
        .groupBy("raw_value")
        .agg(F.count("*").alias("n_estimate"))
    )
    return counts.withColumn(
        "n_total", counts.select(F.sum("n_estimate")).scalar()
    ).filter(F.col("n_estimate") * 100 >= F.col("n_total") * FREQUENT_PERCENT)
