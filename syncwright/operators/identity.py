"""Surrogate numbering: IDENTITY columns without a single-partition window.

A global ``row_number()`` with no ``partitionBy`` moves every row into one task. At scale the rows
stay where they are instead, and are numbered from row counts per partition:

1. the rows are written once, each with its partition and its place in it;
2. a running sum over the partitions' row counts gives each partition's first number;
3. that number plus the place is the row's number.

When the numbers must follow an order, Spark first sorts the rows into ranges. It takes the ranges'
boundaries from a sample, so they hold similar numbers of rows whatever the values are: a single
far-off key doesn't push all others into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncwright.sources.tables import written

_PLACE = "_identity_place"
# monotonically_increasing_id() holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def _first(start: int | DataFrame) -> int:
    return start.first()[0] if isinstance(start, DataFrame) else start


def number_rows(df: DataFrame, column: str, start: int | DataFrame = 1, step: int = 1) -> DataFrame:
    """Add ``column`` numbering the rows start, start + step, ... without a gap.

    Rows are numbered in the order of partitions and of rows within them, without a shuffle. The
    table of first numbers has one row per partition and is broadcast. ``start`` is a number or a
    one-row DataFrame whose first column holds it (see ``next_identity_frame``).
    """
    placed = written(df.withColumn(_PLACE, F.monotonically_increasing_id()), "numbered")
    partition = F.shiftright(_PLACE, _PLACE_BITS)
    sizes = placed.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_partition", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    numbered = placed.join(F.broadcast(offsets), partition == F.col("_partition"))
    return numbered.withColumn(column, (F.lit(_first(start)) + position * F.lit(step)).cast("long")).drop(_PLACE, "_partition", "_before")


def assign_identity(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    start: int | DataFrame = 1,
    step: int = 1,
    rows_per_range: int = 2_000_000,
) -> DataFrame:
    """Add ``column`` numbering the rows start, start + step, ... in ``order_by`` order.

    ``order_by`` should identify rows uniquely (ties are broken arbitrarily); NULLs sort first. The
    input is evaluated once. Up to ``rows_per_range`` rows are numbered by one task, more are sorted
    into ranges of about that size. ``start`` is as in ``number_rows``.
    """
    rows = written(df, "identity")
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranges = math.ceil(rows.count() / rows_per_range)
    if ranges > 1:
        return number_rows(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order), column, start, step)
    position = F.row_number().over(Window.orderBy(*order))
    return rows.withColumn(column, (F.lit(_first(start)) + (position - 1) * F.lit(step)).cast("long"))


def next_identity_frame(df: DataFrame, column: str) -> DataFrame:
    """One row, one column: the first free number after the largest existing value (1 if none)."""
    return df.agg((F.coalesce(F.max(column), F.lit(0)) + 1).cast("long").alias("start"))


def next_identity(df: DataFrame, column: str) -> int:
    """The first free number after the largest existing value (1 for an empty table)."""
    return next_identity_frame(df, column).first()["start"]
