"""Parse numeric values and years from the feed. Malformed text returns null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf(inity)?|nan)\s*+\z"
)
_DECIMAL_PATTERN = r"\A\s*+(?<sign>[+-]?)(?<whole>\d*+)\.\d*+\s*+\z"


def parse_figure(text: Column) -> Column:
    """Parse a decimal (with optional sign, exponent and padding), NaN or Infinity as a double.

    A plain cast also accepts JVM literals such as ``5d`` and ``0x1p3``. Text that ends in a digit
    and contains no ``x`` cannot be such a literal, so nearly all rows skip the regex.
    """
    safe_to_cast = (
        F.substring(text, -1, 1).between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return F.when(safe_to_cast | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_year(text: Column) -> Column:
    """Parse an optionally padded 32-bit integer. Decimals are truncated: ``.5`` and ``.`` give 0."""
    integer_part = F.regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    return F.when(text.contains("."), integer_part).otherwise(text).try_cast("int")


def is_finite(value: Column) -> Column:
    """Return true for finite numbers. Spark orders NaN above infinity, so a range check excludes it."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Return true for finite numbers greater than zero, for which the logarithm is defined."""
    return (value > 0) & (value < math.inf)
