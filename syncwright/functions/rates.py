"""Interest rates: validating raw rate text and reading it exactly as DECIMAL(4,3).

Feeds carry rates as text. A text is a valid rate when it is NULL, or when, after
trimming spaces, it is a plain decimal number with at most three fraction digits and
an absolute value below 10, which is exactly what DECIMAL(4,3) holds. Valid texts are
cast straight to the decimal type, never through a floating-point value, so
'1.25', ' 1.250 ' and '1.250' all read as 1.250.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_TYPE = T.DecimalType(4, 3)

# Optional sign, digits, and an optional point followed by one to three digits.
RATE_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,3})?\z"


def check_rate(text: str) -> None:
    """Raise an error unless the text of a run parameter is a rate that fits DECIMAL(4,3)."""
    if not re.fullmatch(RATE_TEXT_PATTERN.replace(r"\z", ""), text.strip(" ")) or abs(Decimal(text)) >= 10:
        raise ValueError(f"rate {text!r} does not fit DECIMAL(4,3)")


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def rate_text_valid(text: Column) -> Column:
    """True for NULL or a well-formed rate within DECIMAL(4,3); never NULL."""
    trimmed = _trimmed(text)
    well_formed = trimmed.rlike(RATE_TEXT_PATTERN)
    in_range = trimmed.try_cast(RATE_TYPE).isNotNull()
    return text.isNull() | F.coalesce(well_formed & in_range, F.lit(False))


def parse_rate(text: Column) -> Column:
    """The rate as DECIMAL(4,3), or NULL when the text is NULL or not a valid rate."""
    trimmed = _trimmed(text)
    return F.when(trimmed.rlike(RATE_TEXT_PATTERN), trimmed.try_cast(RATE_TYPE))
