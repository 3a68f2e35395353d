"""Summaries and censored distribution fits for non-detects (results below the detection limit)."""

from collections.abc import Iterator
from functools import partial, reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.censoring import CensoredSample, CensoredTerms, censored_terms
from loamline.analytics.readings import (
    PARAMETER_COL,
    is_positive_reading,
    known,
    read_master,
)
from loamline.codes import NON_DETECT_FLAG
from loamline.functions.values import parse_detection_limit
from loamline.storage import materialize

_GROUP_KEYS = [PARAMETER_COL, "year_sampled"]

# Groups with more distinct limits than this have their likelihood computed across multiple tasks.
LIMITS_PER_TASK = 1_000_000

_FIT_SCHEMA = (
    f"{PARAMETER_COL} string, year_sampled int, n_detects bigint, n_non_detects bigint, "
    "geometric_mean double, geometric_sd double"
)


def non_detect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-detect rate and detection limit range per parameter and year.

    Groups with no non-detects are omitted.
    """
    is_non_detect = F.col("data_flag") == NON_DETECT_FLAG
    detection_limit = F.when(is_non_detect, parse_detection_limit(F.col("value_text")))
    return (
        read_master(spark, data_dir)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_non_detect).alias("n_non_detects"),
            (F.count_if(is_non_detect) / F.count("*")).alias("share"),
            F.min(detection_limit).alias("lowest_limit"),
            F.max(detection_limit).alias("highest_limit"),
        )
        .where("n_non_detects > 0")
    )


def censored_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal distribution per parameter and year, treating non-detects as left-censored.

    Rows are first aggregated to sufficient statistics: the count, mean and variance of the log
    values for detects, and a count per distinct detection limit for non-detects.
    Raises ``ConvergenceError`` rather than returning a fit that has not converged.
    """
    master_df = known(read_master(spark, data_dir), *_GROUP_KEYS)
    is_non_detect = F.col("data_flag").eqNullSafe(NON_DETECT_FLAG)
    detect_stats_df = (
        master_df.where(~is_non_detect & is_positive_reading())
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("n_detects"),
            F.avg(F.ln("min_value")).alias("mean"),
            F.var_pop(F.ln("min_value")).alias("variance"),
            (F.min("min_value") < F.max("min_value")).alias("varies"),
        )
        .where("varies")
    )
    limits = materialize(
        master_df.where(is_non_detect)
        .groupBy(
            *_GROUP_KEYS,
            F.ln(parse_detection_limit(F.col("value_text"))).alias("log_limit"),
        )
        .agg(F.count("*").alias("n_below"))
        .where("log_limit IS NOT NULL")
    )
    group_sizes_df = limits.groupBy(*_GROUP_KEYS).agg(
        F.sum("n_below").alias("n_non_detects"),
        (F.count("*") > LIMITS_PER_TASK).alias("is_large"),
    )
    groups_df = materialize(detect_stats_df.join(group_sizes_df, _GROUP_KEYS))
    small_groups = limits.join(groups_df.where("NOT is_large"), _GROUP_KEYS).groupBy(
        *_GROUP_KEYS
    )
    fits_df = small_groups.applyInPandas(_fit_in_task, _FIT_SCHEMA)
    large_fits = [
        _fit_distributed(row, limits)
        for row in groups_df.where("is_large").toLocalIterator()
    ]
    return (
        fits_df.unionByName(spark.createDataFrame(large_fits, _FIT_SCHEMA))
        if large_fits
        else fits_df
    )


def _fit_in_task(limits: pd.DataFrame) -> pd.DataFrame:
    terms_fn = partial(
        censored_terms, limits["log_limit"].to_numpy(), limits["n_below"].to_numpy()
    )
    return pd.DataFrame([_fit_group(limits.iloc[0], terms_fn)])


def _fit_distributed(group: Row, limits: DataFrame) -> dict:
    group_limits_df = limits.where(
        reduce(and_, (F.col(key) == group[key] for key in _GROUP_KEYS))
    )

    def compute_terms(centre: float, point: np.ndarray) -> np.ndarray:
        def compute_batch_terms(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                columns = (batch[name].to_numpy() for name in ("log_limit", "n_below"))
                yield pd.Series(
                    censored_terms(*columns, centre, point), name="part"
                ).reset_index()

        partial_sums_df = group_limits_df.mapInPandas(
            compute_batch_terms, "index bigint, part double"
        )
        return (
            partial_sums_df.groupBy("index")
            .sum("part")
            .toArrow()
            .sort_by("index")[1]
            .to_numpy()
        )

    return _fit_group(group, compute_terms)


def _fit_group(group: Row | pd.Series, terms_fn: CensoredTerms) -> dict:
    sample = CensoredSample(
        group["n_detects"], group["mean"], group["variance"], terms_fn
    )
    geometric_mean, geometric_sd = np.exp(sample.fit()).tolist()
    keys_and_counts = {
        name: group[name] for name in (*_GROUP_KEYS, "n_detects", "n_non_detects")
    }
    return {
        **keys_and_counts,
        "geometric_mean": geometric_mean,
        "geometric_sd": geometric_sd,
    }
