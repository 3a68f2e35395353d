"""Text normalization for matching manually entered names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind tries the trailing match only once per whitespace run, which keeps the scan linear.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def remove_spaces(text: Column) -> Column:
    """Remove spaces (U+0020), preserving tabs and other whitespace."""
    return F.replace(text, F.lit(" "))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def fold_case_and_spaces(text: Column) -> Column:
    """Remove spaces and lowercase ASCII letters.

    ``Sandy Loam`` and ``SandyLoam`` normalize to the same value. Non-ASCII letters keep their case.
    """
    return F.translate(text, ascii_uppercase + " ", ascii_lowercase)
