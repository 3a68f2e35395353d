"""Transformation of validated delivery lines into master table rows."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline import codes
from loamline.functions.values import extract_detection_limit_text
from loamline.operators.cells import drop_no_data, normalize, read_numbers, unpivot
from loamline.operators.samples import METADATA_COLUMNS, SAMPLE_KEY
from loamline.profiles import profile_satisfies
from loamline.schemas import PROVENANCE, TRACED_MASTER

NON_NUMERIC_VALUE = "non_numeric_value"

# A master row plus its source cell and its rejection reason, if any.
ATTEMPTS_SCHEMA = {
    **TRACED_MASTER,
    "column_no": "int",
    "lab_id": "string",
    "sample_id": "string",
    "raw_value": "string",
    "reason": "string",
    **PROVENANCE,
}

# Default values of the quality and statistics columns for a newly loaded single result.
QC_DEFAULTS = {
    "qc_status": codes.QC_UNCHECKED,
    "qc_flag": "",
    "qc_notes": "",
    "data_flag": codes.NO_FLAG,
    "sample_count": 1,
    "st_dev": codes.NOT_APPLICABLE,
    "st_err": codes.NOT_APPLICABLE,
}


class NonDetectMode(Enum):
    """How a load handles results below the detection limit, for profiles that load them.

    ``OFF`` treats them like any other text, ``ONLY`` loads only non-detects as a second run,
    and ``INLINE`` loads them together with the detected results.
    """

    OFF = "off"
    ONLY = "only"
    INLINE = "inline"


def build_attempts(
    lines_df: DataFrame, crosswalk: DataFrame, non_detect_mode: NonDetectMode
) -> DataFrame:
    """Build ``ATTEMPTS_SCHEMA`` rows from lines with metadata, dropping no-data cells."""
    return (
        lines_df.transform(unpivot)
        .transform(normalize)
        .transform(drop_no_data)
        .transform(read_numbers)
        .transform(reject_non_numbers)
        .transform(add_qc_defaults)
        .transform(flag_non_detects, non_detect_mode)
        .transform(apply_crosswalk, crosswalk)
        .transform(conform_output)
    )


def attach_metadata(lines_df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Join each line to every metadata row of its sample, and add ``year_sampled``.

    Joining before the unpivot shuffles one row per sample instead of one per result.
    """
    metadata_df = samples_df.select(*SAMPLE_KEY, *METADATA_COLUMNS, *PROVENANCE)
    return lines_df.join(
        metadata_df.withColumn("year_sampled", F.year("start_date")), SAMPLE_KEY
    )


def reject_non_numbers(cells: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for cells without a numeric value; null for valid cells."""
    return cells.withColumn(
        "reason", F.when(F.isnull("numeric_value"), NON_NUMERIC_VALUE)
    )


def add_qc_defaults(cells: DataFrame) -> DataFrame:
    """Add the ``QC_DEFAULTS`` columns. No statistics are computed."""
    return cells.withColumns(
        {name: F.lit(value) for name, value in QC_DEFAULTS.items()}
    )


def flag_non_detects(cells: DataFrame, mode: NonDetectMode) -> DataFrame:
    """Flag loadable non-detects, keeping the limit as text and nulling the number and reason."""
    if mode is NonDetectMode.OFF:
        return cells
    should_flag = F.col("non_detect") & profile_satisfies(
        lambda profile: profile.loads_non_detects
    )
    updates = {
        "data_flag": F.lit(codes.NON_DETECT_FLAG),
        "value_text": extract_detection_limit_text(F.col("value_text")),
        "numeric_value": F.lit(None).cast("double"),
        "reason": F.lit(None).cast("string"),
    }
    if mode is NonDetectMode.ONLY:
        return cells.filter(should_flag).withColumns(updates)
    return cells.withColumns(
        {
            name: F.when(should_flag, new_value).otherwise(F.col(name))
            for name, new_value in updates.items()
        }
    )


def apply_crosswalk(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Join each cell to every crosswalk definition of its parameter.

    Units are only labels; values are not converted.
    """
    renames = {"parameter_native": "parameter_raw", "unit_native": "unit_raw"}
    return cells.join(crosswalk.withColumnsRenamed(renames), "parameter_raw")


def extend_crosswalk(crosswalk: DataFrame, additions_df: DataFrame) -> DataFrame:
    """Append definitions of new parameters to the crosswalk; existing ones keep their labels."""
    valid_df = additions_df.filter("parameter_native IS NOT NULL")
    return crosswalk.unionByName(
        valid_df.join(crosswalk, "parameter_native", "left_anti")
    )


def conform_output(cells: DataFrame) -> DataFrame:
    """Select the ``ATTEMPTS_SCHEMA`` columns in order, using the value as both min and max."""
    numeric_value = F.col("numeric_value")
    return cells.withColumns(
        {"min_value": numeric_value, "max_value": numeric_value}
    ).selectExpr(*ATTEMPTS_SCHEMA)


def split_rejects(attempts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split attempts into valid rows and rejected rows."""
    return attempts_df.filter("reason IS NULL"), attempts_df.filter(
        "reason IS NOT NULL"
    )
