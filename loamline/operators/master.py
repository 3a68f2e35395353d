"""Corrections and data quality checks for existing rows of the master table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline import codes
from loamline.functions.values import parse_decimal, is_categorical, is_finite
from loamline.operators.joins import (
    bloom_split_by_hash,
    bloom_join,
    materialize_unless_small,
)
from loamline.profiles import CATEGORICAL_PREFIXES
from loamline.sizing import is_small
from loamline.storage import materialize

VISIT_KEY = ["protocol", "event_name"]

RANGE_FLAG = "RANGE"
PH_PARAMETERS = ("ph", "buffer_ph")
MAX_PH = 14

LABEL_COLUMNS = ("unit_raw", "parameter_dataset", "unit_dataset")


def is_reading() -> Column:
    """Check whether a master row holds a measured value: finite and not a placeholder."""
    return is_finite(F.col("min_value")) & (F.col("min_value") != codes.NOT_APPLICABLE)


def has_event() -> Column:
    """Check whether a master row belongs to a known visit."""
    return F.col("event_name").isNotNull() & (F.col("event_name") != codes.UNRESOLVED)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return distinct rows with ``n_copies``, shuffling only those whose hash may be duplicated."""

    def count_copies(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))

    if is_small(df):
        return count_copies(df)
    row_hash = F.xxhash64(*df.columns)
    duplicate_hashes_df = df.groupBy(row_hash).count().filter("count > 1").drop("count")
    candidate_df, unique_df = bloom_split_by_hash(df, row_hash, duplicate_hashes_df)
    # Adding zero normalizes -0.0 to 0.0, as groupBy does.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    unique_counts_df = unique_df.withColumns(
        {**normalized_doubles, "n_copies": F.lit(1).cast("bigint")}
    )
    return count_copies(candidate_df).unionByName(unique_counts_df)


def relabel(master_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Apply crosswalk labels to parameters with exactly one definition, and add the ``outcome``."""
    definitions_df = (
        crosswalk_df.select(
            F.col("parameter_native").alias("parameter_raw"),
            F.struct(F.col("unit_native").alias("unit_raw"), *LABEL_COLUMNS[1:]).alias(
                "labels"
            ),
        )
        .distinct()
        .groupBy("parameter_raw")
        .agg(F.count("*").alias("n_definitions"), F.min("labels").alias("labels"))
    )
    is_unambiguous = F.col("n_definitions") == 1
    is_unchanged = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col("labels")[name]) for name in LABEL_COLUMNS),
    )
    outcome = (
        F.when(F.col("n_definitions").isNull(), "unmapped")
        .when(~is_unambiguous, "ambiguous")
        .when(is_unchanged, "unchanged")
        .otherwise("relabelled")
    )
    labels = {
        name: F.when(is_unambiguous, F.col("labels")[name]).otherwise(F.col(name))
        for name in LABEL_COLUMNS
    }
    return (
        master_df.join(
            materialize_unless_small(definitions_df), "parameter_raw", "left"
        )
        .withColumns({**labels, "outcome": outcome})
        .select(*master_df.columns, "outcome")
    )


def get_unambiguous_dates(visits_df: DataFrame) -> DataFrame:
    """Return ``new_start_date`` and ``new_year`` for visits with exactly one catalog date."""
    dates_df = visits_df.filter("earliest_date = latest_date").selectExpr(
        *VISIT_KEY, "earliest_date AS new_start_date", "year(earliest_date) AS new_year"
    )
    return materialize(dates_df)


def refresh_dates(master_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Update each row's date and year if its visit has an unambiguous date in ``dates_df``."""
    updates = {
        "start_date": F.coalesce("new_start_date", "start_date"),
        "year_sampled": F.coalesce("new_year", "year_sampled"),
    }
    joined_df = bloom_join(master_df, dates_df, VISIT_KEY, "left")
    return joined_df.withColumns(updates).select(*master_df.columns)


def get_changed_dates(changes_df: DataFrame) -> DataFrame:
    """Return the distinct new dates per visit from the output of ``summarize_date_changes``."""
    return materialize(
        changes_df.select(*VISIT_KEY, "new_start_date", "new_year").distinct()
    )


def summarize_date_changes(master_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Summarize what ``refresh_dates`` changes: old and new values per visit, with row counts."""
    old_columns = ("old_start_date", "old_year")
    new_columns = ("new_start_date", "new_year")
    return (
        master_df.groupBy(*VISIT_KEY, "start_date", "year_sampled")
        .count()
        .toDF(*VISIT_KEY, *old_columns, "n_rows")
        .join(dates_df, VISIT_KEY)
        .filter("NOT (new_start_date <=> old_start_date AND new_year <=> old_year)")
        .select(*VISIT_KEY, *old_columns, *new_columns, "n_rows")
    )


def find_rule_violations(master_df: DataFrame) -> DataFrame:
    """Return each master row once per load-time ``rule`` that it now violates."""
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    is_non_detect = F.col("data_flag").eqNullSafe(codes.NON_DETECT_FLAG)
    expected = F.when(
        is_categorical(F.col("parameter_raw"), CATEGORICAL_PREFIXES),
        codes.NOT_APPLICABLE,
    ).otherwise(parse_decimal(F.col("value_text")))
    rules = {
        "no_event": ~has_event(),
        "wrong_year": ~F.col("year_sampled").eqNullSafe(F.year("start_date")),
        "no_label": F.col("parameter_dataset").isNull(),
        "non_detect_number": is_non_detect
        & (min_value.isNotNull() | max_value.isNotNull()),
        "wrong_number": ~is_non_detect
        & ~((min_value == max_value) & (min_value == expected)).eqNullSafe(True),
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return master_df.withColumn("rule", F.explode(violations)).filter(
        "rule IS NOT NULL"
    )


def flag_out_of_range(master_df: DataFrame) -> DataFrame:
    """Set ``RANGE_FLAG`` and a ``reason`` on unchecked values that are physically impossible."""
    value = F.col("min_value")
    is_ph = F.col("parameter_dataset").isin(*PH_PARAMETERS)
    reason = (
        F.when(value < 0, "negative")
        .when(is_ph & (value > MAX_PH), "ph_above_14")
        .when((F.col("unit_dataset") == "%") & (value > 100), "percent_above_100")
    )
    is_unchecked = (F.col("qc_status") == codes.QC_UNCHECKED) & is_reading()
    return master_df.withColumn("reason", F.when(is_unchecked, reason)).withColumn(
        "qc_flag",
        F.when(F.col("reason").isNotNull(), RANGE_FLAG).otherwise(F.col("qc_flag")),
    )
