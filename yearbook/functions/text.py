"""String length limits with SQL ``VARCHAR`` semantics: excess trailing spaces are ignored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrimmed_length(text: Column) -> Column:
    """Count code points, excluding trailing spaces. Other whitespace is counted."""
    return F.length(F.rtrim(text))


def exceeds_length(text: Column, limit: int) -> Column:
    """Return true if the text exceeds ``limit`` characters without trailing spaces; false for null.

    The byte length is checked first because it needs no decoding and rules out nearly all values.
    """
    return (
        text.isNotNull()
        & (F.octet_length(text) > limit)
        & (rtrimmed_length(text) > limit)
    )


def trim_excess_spaces(text: Column, limit: int) -> Column:
    """Truncate text to ``limit`` characters if the excess is all spaces; otherwise keep it as is."""
    can_truncate = (F.octet_length(text) > limit) & (rtrimmed_length(text) <= limit)
    return F.when(can_truncate, F.substring(text, 1, limit)).otherwise(text)
