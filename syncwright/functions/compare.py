"""Comparisons between two versions of a value.

SQL's ``<>`` is unknown when either side is NULL, so a change to or from NULL goes
unnoticed. ``differs`` is the null-safe form: two NULLs are equal and a NULL differs
from any value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Column, new: Column) -> Column:
    """True when the values differ, treating NULLs as ordinary values."""
    return ~old.eqNullSafe(new)


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    result = F.lit(False)
    for old, new in pairs:
        result = result | differs(old, new)
    return result


def fold_case_and_trailing_spaces(text: Column) -> Column:
    """Text with trailing spaces removed and letters lower-cased; accents are kept.

    Lower-casing gives a Greek sigma another form at the end of a word; both forms count as one.
    """
    return F.translate(F.lower(F.rtrim(text)), "ς", "σ")


def differs_ignoring_case(old: Column, new: Column) -> Column:
    """Null-safe string difference ignoring letter case and trailing spaces."""
    return differs(fold_case_and_trailing_spaces(old), fold_case_and_trailing_spaces(new))


def is_true(condition: Column) -> Column:
    """A condition as a definite boolean: unknown counts as not true."""
    return F.coalesce(condition, F.lit(False))
