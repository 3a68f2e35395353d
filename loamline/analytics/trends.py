"""Trend analysis of soil chemistry at the monitoring sites."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    PARAMETER_COL,
    filter_positive_readings,
    read_master,
    filter_readings,
)
from loamline.operators.ordered import SkewAwareGroups

_SERIES_KEYS = ["site_name", PARAMETER_COL]

MIN_TREND_YEARS = 4

# The first year of the laboratory's new reporting method, and the z-value for a 95% interval.
METHOD_CHANGE_YEAR = 2022
Z_95 = 1.96

_EQUATION_SCHEMA = (
    f"{PARAMETER_COL} string, year_sampled int, other_year int, "
    "link double, n_sites bigint, residual double"
)
_INDEX_SCHEMA = (
    f"{PARAMETER_COL} string, year_sampled int, n_sites bigint, year_index double"
)


def revisit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit's lower median with that of the previous visit to the same site."""
    visit_keys = [*_SERIES_KEYS, "event_name"]
    readings_df = filter_readings(
        read_master(spark, data_dir), *visit_keys, "start_date"
    )
    visits = (
        SkewAwareGroups.of(
            readings_df.select(*visit_keys, "start_date", "reading"), _SERIES_KEYS
        )
        .medians("reading", within=["event_name"], start_date=F.min("start_date"))
        .with_previous(["start_date", "event_name"], carried=["lower_median"])
    )
    return visits.rows.selectExpr(
        *visit_keys,
        "start_date",
        "lower_median AS visit_value",
        "previous.event_name AS previous_event",
        "lower_median - previous.lower_median AS change",
        "datediff(date(start_date), date(previous.start_date)) AS days_between",
    )


def site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Theil-Sen slope and Kendall's S of the yearly values per site and parameter.

    Readings are first aggregated to one value per year, so series length is bounded by the number
    of years monitored, regardless of visit frequency. Pairwise slopes are computed in an array
    column and never exploded into rows.
    """
    readings_df = filter_readings(
        read_master(spark, data_dir), *_SERIES_KEYS, "year_sampled"
    )
    point = F.struct(
        F.col("year_sampled").cast("double").alias("year"),
        F.col("lower_median").alias("value"),
    )
    slopes = F.col("slopes")
    n_slopes = F.size("slopes")
    median_slope = (
        slopes[F.shiftright(n_slopes - 1, 1)] + slopes[F.shiftright(n_slopes, 1)]
    ) / 2
    kendall_s = F.aggregate(
        slopes, F.lit(0.0), lambda acc, slope: acc + F.signum(slope)
    )
    return (
        SkewAwareGroups.of(
            readings_df.select(*_SERIES_KEYS, "year_sampled", "reading"), _SERIES_KEYS
        )
        .medians("reading", within=["year_sampled"])
        .rows.groupBy(*_SERIES_KEYS)
        .agg(F.collect_list(point).alias("points"))
        .withColumn("n_years", F.size("points"))
        .where(F.col("n_years") >= MIN_TREND_YEARS)
        .withColumn("slopes", F.sort_array(_pairwise_slopes(F.col("points"))))
        .select(
            *_SERIES_KEYS,
            "n_years",
            median_slope.alias("slope_per_year"),
            kendall_s.cast("bigint").alias("kendall_s"),
        )
    )


def method_change_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the after/before ratio for the method change, with a 95% confidence interval.

    Only sites measured in both periods are included, and all sites are weighted equally.
    """
    is_after_change = F.col("year_sampled") >= METHOD_CHANGE_YEAR
    log_reading = F.ln("reading")
    shifts_df = (
        filter_positive_readings(
            read_master(spark, data_dir), *_SERIES_KEYS, "year_sampled"
        )
        .groupBy(*_SERIES_KEYS)
        .agg(
            (
                F.avg(F.when(is_after_change, log_reading))
                - F.avg(F.when(~is_after_change, log_reading))
            ).alias("shift")
        )
    )
    mean_shift = F.avg("shift")
    n_sites = F.count("shift")
    margin = Z_95 * F.try_divide(F.stddev_samp("shift"), F.sqrt(n_sites))
    return (
        shifts_df.groupBy(PARAMETER_COL)
        .agg(
            n_sites.alias("n_sites"),
            F.exp(mean_shift).alias("ratio"),
            F.exp(mean_shift - margin).alias("ratio_low"),
            F.exp(mean_shift + margin).alias("ratio_high"),
        )
        .where("n_sites > 1")
    )


def site_adjusted_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly index per parameter, controlling for which sites were visited.

    Fits site and year fixed effects to the mean log values by least squares. Demeaning within each
    site removes the site effects and leaves one normal equation per year. Spark sums those
    equations across sites, and each parameter's small linear system is then solved exactly.
    """
    observations_df = (
        filter_positive_readings(
            read_master(spark, data_dir), *_SERIES_KEYS, "year_sampled"
        )
        .groupBy(*_SERIES_KEYS, "year_sampled")
        .agg(F.avg(F.ln("reading")).alias("value"))
    )
    return (
        observations_df.groupBy(*_SERIES_KEYS)
        .agg(F.collect_list(F.struct("year_sampled", "value")).alias("points"))
        .select(PARAMETER_COL, "points.year_sampled", "points.value")
        .mapInPandas(_build_normal_equations, _EQUATION_SCHEMA)
        .groupBy(PARAMETER_COL, "year_sampled", "other_year")
        .agg(*(F.sum(term).alias(term) for term in ("link", "n_sites", "residual")))
        .groupBy(PARAMETER_COL)
        .applyInPandas(_solve_year_effects, _INDEX_SCHEMA)
    )


def _pairwise_slopes(points: Column) -> Column:
    def slopes_to_preceding_points(point: Column, index: Column) -> Column:
        return F.transform(
            F.slice(points, 1, index),
            lambda other: (point.value - other.value) / (point.year - other.year),
        )

    return F.flatten(F.transform(points, slopes_to_preceding_points))


def _build_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's contribution to the normal equations as sparse year-by-year matrices."""
    for batch in batches:
        for parameter, sites in batch.groupby(PARAMETER_COL):
            n_years = sites["value"].map(len).to_numpy()
            sampled_years = np.concatenate(list(sites["year_sampled"]))
            years, year_indices = np.unique(sampled_years, return_inverse=True)
            site_indices = np.repeat(np.arange(len(sites)), n_years)
            values = np.concatenate(list(sites["value"]))
            demeaned = (
                values - (np.bincount(site_indices, values) / n_years)[site_indices]
            )

            incidence = np.zeros((len(sites), len(years)))
            incidence[site_indices, year_indices] = 1
            link_matrix = incidence.T @ (incidence / n_years[:, None])
            rows, cols = np.nonzero(link_matrix)
            yield pd.DataFrame(
                {
                    PARAMETER_COL: parameter,
                    "year_sampled": years[rows],
                    "other_year": years[cols],
                    "link": link_matrix[rows, cols],
                    "n_sites": np.diag(np.bincount(year_indices))[rows, cols],
                    "residual": np.diag(np.bincount(year_indices, demeaned))[
                        rows, cols
                    ],
                }
            )


def _solve_year_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for the yearly index, using the earliest year as the baseline with zero effect.

    Years that are not connected to the baseline through shared sites get NaN.
    """
    years = equations.query("year_sampled == other_year").sort_values("year_sampled")
    link_matrix = equations.pivot(
        index="year_sampled", columns="other_year", values="link"
    )
    link_matrix = link_matrix.fillna(0).to_numpy()

    connected = np.arange(len(years)) == 0
    while (reachable := link_matrix[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]

    normal_matrix = np.diag(years["n_sites"].to_numpy()) - link_matrix
    effects = np.where(connected, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)],
        years["residual"].to_numpy()[free_indices],
    )
    return years[[PARAMETER_COL, "year_sampled", "n_sites"]].assign(
        year_index=np.exp(effects)
    )
