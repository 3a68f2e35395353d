"""From the wide lines of blocks to one cleaned *cell* per sample and parameter."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline import codes
from loamline.functions.values import (
    parse_decimal,
    is_categorical,
    is_non_detect,
    is_reported,
    normalize_value,
    null_if_missing,
)
from loamline.profiles import per_profile, profile_satisfies

# The outcomes of cleaning a cell.
EMPTY = "empty"
NO_DATA = "no_data"
REJECTED = "rejected"
ACCEPTED = "accepted"

CELL_COLUMNS = (
    "delivery_id",
    "block_no",
    "row_no",
    "column_no",
    "lab_id",
    "sample_id",
    "parameter_raw",
    "raw_value",
)


def unpivot(lines: DataFrame) -> DataFrame:
    """One row per reported result, with ``column_no``, ``parameter_raw`` and ``raw_value``.

    Results are named by position, so lines of any mix of layouts unpivot in one pass. Other
    columns are carried along, which lets callers join before the rows multiply.
    """
    return (
        lines.selectExpr("*", "posexplode_outer(results) AS (position, raw_value)")
        .filter(is_reported(F.col("raw_value")))
        .selectExpr(
            "* EXCEPT (position, results, parameter_names)",
            "position + 1 AS column_no",
            "get(parameter_names, position) AS parameter_raw",
        )
    )


def unpivot_with_nulls(lines: DataFrame) -> DataFrame:
    """Like ``unpivot``, with a null ``raw_value`` for each named column that is left empty."""
    return (
        lines.selectExpr(
            "*", "posexplode(parameter_names) AS (position, parameter_raw)"
        )
        .withColumn("raw_value", null_if_missing(F.get("results", "position")))
        .selectExpr(
            "* EXCEPT (position, results, parameter_names)", "position + 1 AS column_no"
        )
    )


def normalize(cells: DataFrame) -> DataFrame:
    """Add each cell's ``value_text``, and whether it says ``no_data`` or is a ``non_detect``."""
    raw_value = F.col("raw_value")
    value_text = F.col("value_text")
    verbatim = profile_satisfies(lambda profile: not profile.cleans_values)
    normalized = normalize_value(raw_value, F.col("no_data_marker"))
    with_text = cells.withColumn(
        "value_text", F.when(verbatim, raw_value).otherwise(normalized)
    )
    return with_text.withColumns(
        {
            "no_data": ~verbatim & (value_text == codes.NO_DATA),
            "non_detect": is_non_detect(value_text),
        }
    )


def drop_no_data(cells: DataFrame) -> DataFrame:
    """The normalized cells that hold something other than a no-data marker."""
    return cells.filter("NOT no_data")


def read_numbers(cells: DataFrame) -> DataFrame:
    """Add the ``numeric_value`` that the master table stores for a cell; null if it has none.

    The number is read from the value as delivered, so ``1 200`` has none even though its
    normalized text looks like one. A class such as a texture gets a placeholder whatever it says.
    """
    categorical = per_profile(
        lambda profile: profile.categorical_prefixes,
        partial(is_categorical, F.col("parameter_raw")),
    )
    number = F.when(categorical, codes.NOT_APPLICABLE).otherwise(
        parse_decimal(F.col("raw_value"))
    )
    # As a plain column, the parsing would be copied into every later filter and run again there.
    return cells.withColumn("numeric_value", F.explode_outer(F.array(number)))


def clean_cells(cells: DataFrame) -> DataFrame:
    """The cells normalized, with their ``outcome`` and, if accepted, their ``numeric_value``."""
    outcome = (
        F.when(F.isnull("raw_value"), EMPTY)
        .when(F.col("no_data"), NO_DATA)
        .when(F.isnull("numeric_value"), REJECTED)
        .otherwise(ACCEPTED)
    )
    accepted_value = F.expr("if(raw_value IS NULL OR no_data, NULL, numeric_value)")
    return read_numbers(normalize(cells)).withColumns(
        {"outcome": outcome, "numeric_value": accepted_value}
    )


def count_outcomes(lines: DataFrame) -> DataFrame:
    """Per column of every block, how many of its lines ended in each outcome."""
    outcomes = (EMPTY, NO_DATA, REJECTED, ACCEPTED)
    return (
        clean_cells(unpivot_with_nulls(lines))
        .groupBy("delivery_id", "block_no", "column_no", "parameter_raw")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            ),
            F.count_if("non_detect").alias("n_non_detects"),
        )
    )
