"""Cleaning a dirty source extract down to one trustworthy row per key.

Source extracts repeat rows and sometimes carry conflicting copies of a key. The rule
here: drop NULL keys, count exact repeats once, and drop every key that still has more
than one distinct row, since there is no way to tell which copy is right.

It is one aggregation by key: the smallest and largest whole row per key are equal
exactly when all of the key's rows are equal (NULL fields compare equal inside a
struct). Partial aggregation runs before the shuffle, so repeated rows collapse on the
map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_clean_rows(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected keys with a reason) of a dirty extract.

    Rejected keys are 'null_key' (one row per distinct NULL-key row) and
    'conflicting_copies' (one row per key with several distinct rows).
    """
    key = list(key)
    non_key = [c for c in df.columns if c not in key]
    not_null = None
    for k in key:
        not_null = F.col(k).isNotNull() if not_null is None else not_null & F.col(k).isNotNull()
    row = F.struct(*[F.col(c) for c in non_key])
    grouped = df.where(not_null).groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    consistent = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    clean = consistent.select(*key, *[F.col(f"_lo.{c}").alias(c) for c in non_key]).select(*df.columns)
    conflicting = grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *key, F.lit("conflicting_copies").alias("reason")
    )
    null_keys = df.where(~not_null).select(*key).distinct().select(*key, F.lit("null_key").alias("reason"))
    return clean, conflicting.unionByName(null_keys)


def clean_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The clean rows of a dirty extract (see ``split_clean_rows``)."""
    return split_clean_rows(df, key)[0]
