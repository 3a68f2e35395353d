"""Column expressions for normalizing and parsing delivered values."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamline.codes import NO_DATA, NON_DETECT_FLAG
from loamline.functions.text import remove_spaces, strip_whitespace

# Strings that spreadsheets use for a missing value. Matching is exact.
MISSING_VALUE_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_NUMBER_PATTERN = (
    r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
)
_PLAIN_NUMBER_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def is_reported(text: Column) -> Column:
    """Check that the text is not a missing-value marker. Returns null for a null cell."""
    return ~text.isin(*MISSING_VALUE_MARKERS)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(is_reported(text), text)


def normalize_value(text: Column, no_data_marker: Column) -> Column:
    """Replace each literal occurrence of the no-data marker with ``ND``, then remove all spaces."""
    marker = F.coalesce(no_data_marker, F.lit(""))
    return remove_spaces(F.replace(text, marker, F.lit(NO_DATA)))


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse the text as a finite double, returning null if it is invalid.

    A plain cast would also accept ``1d``, ``inf`` and surrounding whitespace.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER_PATTERN) & is_finite(number), number)


def is_categorical(parameter: Column, prefixes: Sequence[str]) -> Column:
    """Check whether the parameter name starts with any of the prefixes (case-sensitive)."""
    return reduce(operator.or_, (parameter.startswith(prefix) for prefix in prefixes))


def is_non_detect(text: Column) -> Column:
    """Check whether the text reports a result below the detection limit, such as ``<0.5``."""
    return text.contains(NON_DETECT_FLAG)


def extract_detection_limit_text(text: Column) -> Column:
    """Extract a non-detect's detection limit as a string, without halving or validating it."""
    return strip_whitespace(F.replace(text, F.lit(NON_DETECT_FLAG)))


def parse_detection_limit(value_text: Column) -> Column:
    """Parse a stored detection limit, returning null for malformed values such as ``=1``."""
    return F.when(
        value_text.rlike(_PLAIN_NUMBER_PATTERN), value_text.try_cast("double")
    )
