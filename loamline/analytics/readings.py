"""Helpers for reading and filtering the master table in analytics jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.text import fold_case_and_spaces
from loamline.operators.master import has_event, is_reading
from loamline.operators.ordered import mode_by_group
from loamline.sources.tables import Tables

PARAMETER_COL = "parameter_dataset"

# The numeric parameters that every delivery format reports.
ROUTINE_CHEMISTRY = (
    "ph",
    "conductivity",
    "organic_matter",
    "nitrate_n",
    "ammonium_n",
    "phosphorus",
    "potassium",
    "magnesium",
    "sulfur",
    "zinc",
    "iron",
    "manganese",
    "copper",
)
BULK_DENSITY = "bulk_density"
TEXTURE = "texture"


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master table from ``data_dir``."""
    return Tables(spark, data_dir).soil_chemistry


def known(master_df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. An unresolved ``event_name`` counts as null."""
    for column in columns:
        master_df = master_df.filter(
            has_event() if column == "event_name" else F.col(column).isNotNull()
        )
    return master_df


def filter_readings(master_df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep numeric measurements with no missing ``required_cols`` and add a ``reading`` column."""
    return (
        known(master_df, *required_cols)
        .filter(is_reading())
        .withColumn("reading", F.col("min_value"))
    )


def is_positive_reading() -> Column:
    """Return whether ``min_value`` is positive and finite, so it can be log-transformed."""
    return (F.col("min_value") > 0) & (F.col("min_value") < float("inf"))


def filter_positive_readings(master_df: DataFrame, *required_cols: str) -> DataFrame:
    """Apply ``filter_readings`` and keep only positive readings."""
    return filter_readings(master_df, *required_cols).filter(is_positive_reading())


def with_logarithm(master_df: DataFrame) -> DataFrame:
    """Add a ``logarithm`` column: the natural log of a positive reading, otherwise null."""
    return master_df.withColumn(
        "logarithm", F.when(is_positive_reading(), F.ln("min_value"))
    )


def mean_logarithm(parameter: str) -> Column:
    """Return an aggregate for the mean ``logarithm`` of ``parameter``; null if it has no values."""
    return F.avg(F.when(F.col(PARAMETER_COL) == parameter, F.col("logarithm")))


def get_visit_textures(master_df: DataFrame) -> DataFrame:
    """Return each visit's most frequent ``texture`` class after normalizing case and whitespace."""
    textures_df = known(master_df, "event_name").filter(F.col(PARAMETER_COL) == TEXTURE)
    normalized_df = textures_df.withColumn(
        TEXTURE, fold_case_and_spaces(F.col("value_text"))
    )
    return mode_by_group(normalized_df, ["event_name"], TEXTURE)
