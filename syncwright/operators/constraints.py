"""Key, reference, required-value and domain checks.

Each check returns a DataFrame of violations; an empty result means the rule holds.
Jobs run the checks before publishing and publish nothing when one finds rows.
All checks are aggregations or anti/semi joins, so they run in parallel and
pre-aggregate before shuffling: a key carried by a third of the rows becomes one
partial count per map task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that are NULL or on more than one row.

    ``row_count`` counts the rows carrying the value (all NULL keys form one group)
    and ``distinct_rows`` the distinct rows among them, so exact repeats and
    conflicting copies can be told apart.
    """
    key = list(key)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = per_row.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    null_key = None
    for k in key:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    return grouped.where((F.col("row_count") > 1) | null_key).select(
        *key, F.col("row_count").cast("long"), F.col("distinct_rows").cast("long")
    )


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values on more than one row, or NULL, with their row count (cheaper than check_primary_key)."""
    key = list(key)
    null_key = None
    for k in key:
        null_key = F.col(k).isNull() if null_key is None else null_key | F.col(k).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | null_key)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: Mapping[str, str], report: Sequence[str] | None = None) -> DataFrame:
    """Distinct child rows whose non-NULL reference matches no parent key.

    ``on`` maps child columns to parent columns; ``report`` picks the columns to
    return (default: the reference columns).
    """
    child_cols = list(on.keys())
    not_null = None
    for c in child_cols:
        not_null = F.col(c).isNotNull() if not_null is None else not_null & F.col(c).isNotNull()
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).where(not_null).distinct()
    columns = list(report) if report else child_cols
    candidates = child.where(not_null).select(*dict.fromkeys(columns + child_cols))
    return candidates.join(parent_keys, child_cols, "left_anti").select(*columns).distinct()


def check_not_null(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the number of rows missing a required value."""
    missing = None
    for c in columns:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    return df.where(missing).groupBy(*key).agg(F.count(F.lit(1)).alias("null_rows"))


def check_max_length(df: DataFrame, table_name: str, key: str, lengths: Mapping[str, int]) -> DataFrame:
    """Strings longer than their declared length, one row per (key, column, value).

    Length counts Unicode code points, trailing spaces included; NULL never violates.
    """
    if not lengths:
        raise ValueError("check_max_length needs at least one column with a declared length")
    parts = []
    for column, limit in lengths.items():
        parts.append(
            df.where(F.char_length(F.col(column)) > limit).select(
                F.lit(table_name).alias("table_name"),
                F.col(key).cast("long").alias("row_key"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
                F.char_length(F.col(column)).cast("int").alias("length"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.distinct()


def check_delete_restrict(deleted: DataFrame, child: DataFrame, on: str, counted: str, label: str = "owned") -> DataFrame:
    """Deleted parent rows that still have children: a reference without cascade forbids them.

    ``deleted`` holds the deletions (any columns including ``on``); the result adds
    the number of distinct ``counted`` values among each parent's children. The
    children are counted with a two-step aggregation (distinct pairs, then a count
    per parent), so a parent with a third of all children still spreads over tasks.
    """
    owned = child.where(F.col(on).isNotNull()).select(on, counted).distinct().groupBy(on).agg(F.count(F.lit(1)).alias(label))
    return deleted.join(owned, on, "inner")
