"""Data quality checks that flag stored results for review by data stewards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    PARAMETER_COL,
    known,
    read_master,
    filter_readings,
)
from loamline.codes import QC_UNCHECKED
from loamline.operators.ordered import SkewAwareGroups, running_total
from loamline.storage import materialize

PARTICLE_SIZES = ("sand", "silt", "clay")
BASE_CATIONS = ("k_saturation", "ca_saturation", "mg_saturation", "na_saturation")

# Values below this are treated as zero.
EPSILON = 1e-9
AGREEMENT_TOLERANCE = 0.05

# Constants for the Iglewicz-Hoaglin modified z-score, and the minimum readings per series.
MAD_SCALE = 0.6745
OUTLIER_Z_THRESHOLD = 3.5
MIN_HISTORY = 8

ROUTINE_PERCENT = 80
VISITS_PER_SAMPLE = 20


def check_derived_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each visit's particle size sum, base saturation and C:N ratio to within 5%."""
    input_parameters = (
        *PARTICLE_SIZES,
        *BASE_CATIONS,
        "base_saturation",
        "c_n_ratio",
        "total_carbon",
        "total_nitrogen",
    )
    nitrogen = F.col("total_nitrogen")
    checks = {
        "particle_sum": (sum(map(F.col, PARTICLE_SIZES)), F.lit(100.0)),
        "base_saturation": (F.col("base_saturation"), sum(map(F.col, BASE_CATIONS))),
        "c_n_ratio": (
            F.col("c_n_ratio"),
            F.when(nitrogen > EPSILON, F.col("total_carbon") / nitrogen),
        ),
    }
    check_structs = (
        F.struct(
            F.lit(name).alias("check_name"),
            reported.alias("reported"),
            expected.alias("expected"),
        )
        for name, (reported, expected) in checks.items()
    )
    abs_diff = F.abs(F.col("reported") - F.col("expected"))
    return (
        compute_visit_means(read_master(spark, data_dir), input_parameters)
        .select("event_name", F.inline(F.array(*check_structs)))
        .filter("reported IS NOT NULL AND expected IS NOT NULL")
        .withColumn(
            "agrees", abs_diff <= AGREEMENT_TOLERANCE * F.abs("expected") + EPSILON
        )
    )


def compute_visit_means(master_df: DataFrame, parameters: tuple[str, ...]) -> DataFrame:
    """Pivot to one row per visit that has any of ``parameters``, with a mean column for each."""
    mean_exprs = (
        F.avg(F.when(F.col(PARAMETER_COL) == name, F.col("reading"))).alias(name)
        for name in parameters
    )
    readings_df = filter_readings(master_df, "event_name").filter(
        F.col(PARAMETER_COL).isin(*parameters)
    )
    return readings_df.groupBy("event_name").agg(*mean_exprs)


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings per site and parameter using the median absolute deviation (MAD)."""
    series_keys = ["site_name", PARAMETER_COL]
    readings_df = filter_readings(read_master(spark, data_dir), *series_keys)
    deviation = F.col("reading") - F.col("site_median")
    return (
        SkewAwareGroups.of(
            readings_df.select(*series_keys, "event_name", "reading"), series_keys
        )
        .with_median("site_median", F.col("reading"))
        .with_median("mad", F.abs(deviation))
        .rows.withColumn("score", F.try_divide(MAD_SCALE * deviation, F.col("mad")))
        .filter(F.col("n_values") >= MIN_HISTORY)
        .filter((F.col("mad") >= EPSILON) & (F.abs("score") > OUTLIER_Z_THRESHOLD))
        .select(*series_keys, "event_name", "reading", "site_median", "mad", "score")
    )


def parameter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parameters missing from a visit but present in at least 80% of its season's visits.

    A season is all visits with the same protocol and year.
    """
    season_keys = ["protocol", "year_sampled"]
    visits_df = materialize(
        known(read_master(spark, data_dir), *season_keys, "event_name", PARAMETER_COL)
        .groupBy(*season_keys, "event_name")
        .agg(F.collect_set(PARAMETER_COL).alias("reported"))
    )
    visit_counts_df = visits_df.groupBy(*season_keys).agg(
        F.count("*").alias("n_events")
    )
    routine_parameters_df = (
        visits_df.select(*season_keys, F.explode("reported").alias(PARAMETER_COL))
        .groupBy(*season_keys, PARAMETER_COL)
        .agg(F.count("*").alias("n_having"))
        .join(visit_counts_df, season_keys)
        .filter(F.col("n_having") * 100 >= F.col("n_events") * ROUTINE_PERCENT)
    )
    return (
        visits_df.join(materialize(routine_parameters_df), season_keys)
        .filter(~F.array_contains("reported", F.col(PARAMETER_COL)))
        .select(*season_keys, "event_name", PARAMETER_COL, "n_events", "n_having")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 5% of unchecked visits, rounded up, stratified by protocol and year.

    Visits with the smallest SHA-256 hashes of their event names are selected, so the sample is
    reproducible.
    """
    candidates_df = materialize(
        known(read_master(spark, data_dir), "event_name")
        .filter(F.col("qc_status") == QC_UNCHECKED)
        .select("protocol", "year_sampled", "event_name")
        .distinct()
        .select(F.struct("protocol", "year_sampled").alias("stratum"), "event_name")
    )
    stratum_sizes_df = materialize(
        candidates_df.groupBy("stratum").agg(F.count("*").alias("n_candidates"))
    )
    hashed_df = candidates_df.withColumn("digest", F.sha2("event_name", 256))
    # Hashes are uniformly distributed, so their prefixes split any stratum into balanced buckets.
    bucket = F.substring("digest", 1, 4)
    ranked_df = running_total(
        hashed_df, ["stratum"], "digest", bucket, "rank", F.lit(1)
    )
    return (
        ranked_df.join(stratum_sizes_df, "stratum")
        .filter((F.col("rank") - 1) * VISITS_PER_SAMPLE < F.col("n_candidates"))
        .select("stratum.*", "event_name", "n_candidates")
    )
