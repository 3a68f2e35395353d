"""Correlations between soil parameters across field visits."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.analytics.readings import (
    PARAMETER_COL,
    filter_positive_readings,
    read_master,
)
from loamline.operators.ordered import SkewAwareGroups
from loamline.storage import materialize

_PAIR_KEYS = ["parameter_a", "parameter_b"]
_MOMENTS_SCHEMA = (
    "parameter_a string, parameter_b string, n bigint, "
    "mean_a double, low_a double, high_a double, sum_aa double, "
    "mean_b double, low_b double, high_b double, sum_bb double, sum_ab double"
)


def parameter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of log values for each pair of parameters.

    Each pair uses only the visits that have both parameters. Tasks pivot batches of visits into
    matrices and emit only their central moments, which avoids a row per visit and parameter pair.
    """
    readings_df = filter_positive_readings(
        read_master(spark, data_dir), "event_name", PARAMETER_COL
    )
    entry = F.struct(
        F.col(PARAMETER_COL).alias("name"), F.ln("lower_median").alias("value")
    )
    moments_df = materialize(
        SkewAwareGroups.of(
            readings_df.select("event_name", PARAMETER_COL, "reading"), ["event_name"]
        )
        .medians("reading", within=[PARAMETER_COL])
        .rows.groupBy("event_name")
        .agg(F.collect_list(entry).alias("results"))
        .select("results")
        .mapInArrow(_compute_batch_moments, _MOMENTS_SCHEMA)
    )
    global_means_df = moments_df.groupBy(*_PAIR_KEYS).agg(
        *(F.expr(f"sum(n * mean_{side}) / sum(n) AS centre_{side}") for side in "ab")
    )
    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    pearson = F.try_divide(
        _merge_comoments("a", "b"),
        F.sqrt(_merge_comoments("a", "a") * _merge_comoments("b", "b")),
    )
    return (
        moments_df.join(materialize(global_means_df), _PAIR_KEYS)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.sum("n").alias("n_events"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter("n_events >= 3")
    )


def _merge_comoments(left: str, right: str) -> Column:
    """Sum the within-batch and between-batch terms into a co-moment about the global means."""
    between_batch = (
        f"n * (mean_{left} - centre_{left}) * (mean_{right} - centre_{right})"
    )
    return F.expr(f"sum(sum_{left}{right} + {between_batch})")


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["results"].flatten()
        names = entries.field("name").unique().sort()
        row_indices = pc.list_parent_indices(batch["results"]).to_numpy()
        col_indices = pc.index_in(entries.field("name"), names).to_numpy()
        matrix = np.full((batch.num_rows, len(names)), np.nan)
        matrix[row_indices, col_indices] = entries.field("value").to_numpy()

        for a_index in range(len(names) - 1):
            visits = matrix[~np.isnan(matrix[:, a_index])]
            b_indices = (
                a_index
                + 1
                + np.flatnonzero(~np.isnan(visits[:, a_index + 1 :]).all(axis=0))
            )
            yield pa.record_batch(
                {
                    "parameter_a": pa.repeat(names[a_index], len(b_indices)),
                    "parameter_b": names.take(b_indices),
                    **_compute_column_moments(
                        visits[:, [a_index]], visits[:, b_indices]
                    ),
                }
            )


def _compute_column_moments(
    a_values: np.ndarray, b_values: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the moments of the single column ``a_values`` with each column of ``b_values``.

    ``a_values`` must have no NaNs. Each pair skips the rows where its ``b_values`` column is NaN.
    """
    valid_mask = ~np.isnan(b_values)
    moments = {"n": valid_mask.sum(axis=0)}
    centred = {}
    for side, values in (
        ("a", np.broadcast_to(a_values, b_values.shape)),
        ("b", b_values),
    ):
        mean = values.sum(axis=0, where=valid_mask) / moments["n"]
        centred[side] = np.where(valid_mask, values - mean, 0)
        moments[f"mean_{side}"] = mean
        moments[f"low_{side}"] = values.min(axis=0, where=valid_mask, initial=np.inf)
        moments[f"high_{side}"] = values.max(axis=0, where=valid_mask, initial=-np.inf)
        moments[f"sum_{side}{side}"] = (centred[side] ** 2).sum(axis=0)
    return {**moments, "sum_ab": (centred["a"] * centred["b"]).sum(axis=0)}
