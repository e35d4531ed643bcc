"""Cleaning and parsing functions for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column
from lanecast.functions.numeric import finite_or_null

# The lookbehind keeps matching time linear on text with long runs of internal whitespace.
_TRIM_PATTERN = r"^\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and ideographic spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces, returning null if invalid.

    A plain cast would also accept `NaN`, `inf`, `60d` and hexadecimal numbers.
    """
    text = as_column(text).cast("string")
    # None of those formats both start with 1-9 and end with a digit, so typical numbers can skip the regex.
    use_fast_path = (
        (text >= "1")
        & (text < ":")
        & text.cast("binary").substr(-1, 1).between(F.lit(b"0"), F.lit(b"9"))
    )
    return F.when(
        use_fast_path | text.rlike(_DECIMAL_PATTERN),
        finite_or_null(text.try_cast("double")),
    )


def sanitize_filename(text: ColumnOrName) -> Column:
    """Make text safe for filenames by replacing everything except letters, numbers, `-` and `_` with `_`."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_-]", "_")
