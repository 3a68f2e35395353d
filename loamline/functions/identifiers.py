"""Column expressions for parsing and validating lab IDs and field sample IDs.

An upland sample ID such as ``KZKS_008_20220709_CM`` consists of a site, date token and bag type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_NAME_LENGTH = 8
AREA_NAME_LENGTH = 4

# Sample ID suffixes for the bulk-density bag and the chemistry bag.
BULK_DENSITY_SUFFIX = "_BD"
CHEMISTRY_SUFFIX = "_CM"

_RANGE_ID_PATTERN = r"\AR(0|[1-9][0-9]*)\z"
_LAB_ID_PATTERN = r"\A([Rr]|[0-9]{4}[Ss])[0-9]+\z"


def site_name(sample_id: Column) -> Column:
    """Extract the site name prefix from a sample ID."""
    return F.substring(sample_id, 1, SITE_NAME_LENGTH)


def extract_area_name(site_name: Column) -> Column:
    """Extract the monitoring area prefix from a site name."""
    return F.substring(site_name, 1, AREA_NAME_LENGTH)


def event_name(sample_id: Column) -> Column:
    """Extract everything before the third underscore, or the whole sample ID if there is none."""
    return F.substring_index(sample_id, "_", 3)


def extract_date_token(sample_id: Column) -> Column:
    """Extract the third underscore-delimited field, or an empty string if there is none.

    The token is used as a join key and is never parsed as a date.
    """
    return F.split_part(sample_id, F.lit("_"), F.lit(3))


def harmonize_sample_id(sample_id: Column) -> Column:
    """Convert a bulk-density sample ID to the corresponding chemistry sample ID."""
    return F.replace(sample_id, F.lit(BULK_DENSITY_SUFFIX), F.lit(CHEMISTRY_SUFFIX))


def looks_like_lab_id(text: Column) -> Column:
    """Return whether the text matches a lab ID format (``R998``, ``2024S10417``), ignoring case."""
    return text.rlike(_LAB_ID_PATTERN)


def is_id_range(first_id: Column, last_id: Column) -> Column:
    """Return whether both IDs are ``R`` plus a number without leading zeros, and first <= last."""
    return (
        first_id.rlike(_RANGE_ID_PATTERN)
        & last_id.rlike(_RANGE_ID_PATTERN)
        & _id_less_or_equal(first_id, last_id)
    )


def in_id_range(lab_id: Column, first_id: Column, last_id: Column) -> Column:
    """Return whether ``lab_id`` matches the range ID format and is within the inclusive bounds."""
    return (
        lab_id.rlike(_RANGE_ID_PATTERN)
        & _id_less_or_equal(first_id, lab_id)
        & _id_less_or_equal(lab_id, last_id)
    )


def _id_less_or_equal(left: Column, right: Column) -> Column:
    """Compare range IDs numerically, using length then string order to avoid integer overflow."""
    left_length = F.length(left)
    right_length = F.length(right)
    return F.when(left_length == right_length, left <= right).otherwise(
        left_length < right_length
    )
