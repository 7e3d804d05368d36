"""Ordered scans within a key that stay parallel when one key is hot.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one task.
When one key holds a third of the rows, that task does a third of the work. The
scans here cut each key's rows into segments by ranges of the order column, scan
inside each (key, segment), and stitch segments together through a small table
with one row per (key, segment):

* ``next_within_key``: the following row's value in order (``lead``);
* ``max_before_within_key``: the largest value among rows strictly earlier in order;
* ``running_max``: the largest values so far, which also carries states forward.

Segments cost further exchanges of all rows. ``by_length`` keeps them to the keys that need them.

The number of segments follows from the row count (about ``rows_per_segment`` rows
each), so the hottest key's rows spread over as many tasks as the data needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.functions.times import micros

_SEG = "_segment"


def _as_number(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return micros(F.col(column), dtype)
    return F.col(column).cast("long")


def with_segments(df: DataFrame, order: str, rows_per_segment: int = 1_000_000) -> DataFrame:
    """Add ``_segment``: equal-width ranges of ``order``, about ``rows_per_segment`` rows each."""
    number = _as_number(df, order)
    stats = df.agg(F.min(number).alias("lo"), F.max(number).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    segments = max(1, math.ceil((stats["n"] or 0) / rows_per_segment))
    if stats["lo"] is None or segments == 1:
        return df.withColumn(_SEG, F.lit(0).cast("long"))
    width = (stats["hi"] - stats["lo"] + 1) / segments
    seg = F.least(F.floor((number - F.lit(stats["lo"])) / F.lit(width)).cast("long"), F.lit(segments - 1))
    return df.withColumn(_SEG, seg)


def by_length(df: DataFrame, key: str, scan: Callable[[DataFrame, bool], DataFrame], longest: int = 1_000_000) -> DataFrame:
    """``scan(rows, long)`` of the keys with up to ``longest`` rows, and apart from them of those with more.

    Keys with more rows are few, whatever the size of ``df``, which is read once more to find them.
    """
    keys = [r[0] for r in df.groupBy(key).count().where(F.col("count") > longest).select(key).collect()]
    if not keys:
        return scan(df, False)
    long = F.coalesce(F.col(key).isin(keys), F.lit(False))
    return scan(df.where(~long), False).unionByName(scan(df.where(long), True))


def next_within_key(df: DataFrame, key: str, order: str, value: str, out: str, rows_per_segment: int = 1_000_000) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same key in ``order`` order (NULL for the last).

    ``order`` must be unique within a key and non-NULL.
    """
    seg = with_segments(df, order, rows_per_segment)
    inside = Window.partitionBy(key, _SEG).orderBy(order)
    seg = seg.withColumn("_next", F.lead(F.struct(F.col(value).alias("v")), 1).over(inside))
    firsts = seg.groupBy(key, _SEG).agg(F.min_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_first"))
    across = Window.partitionBy(key).orderBy(_SEG)
    following = firsts.select(key, _SEG, F.lead("_first", 1).over(across).alias("_next_segment_first"))
    joined = seg.join(following, [key, _SEG], "left")
    nxt = F.when(F.col("_next").isNotNull(), F.col("_next.v")).otherwise(F.col("_next_segment_first.v"))
    return joined.withColumn(out, nxt).drop("_next", "_next_segment_first", _SEG)


def max_before_within_key(df: DataFrame, key: str, order: str, value: str, out: str, rows_per_segment: int = 1_000_000) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same key strictly earlier in ``order``.

    Rows that tie on ``order`` are not earlier than each other: ties are first
    collapsed to one row per (key, order) before the scan.
    """
    points = df.groupBy(key, order).agg(F.max(value).alias("_point_max"))
    seg = with_segments(points, order, rows_per_segment)
    inside = Window.partitionBy(key, _SEG).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_inside_before", F.max("_point_max").over(inside))
    seg_max = seg.groupBy(key, _SEG).agg(F.max("_point_max").alias("_seg_max"))
    across = Window.partitionBy(key).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    earlier = seg_max.select(key, _SEG, F.max("_seg_max").over(across).alias("_segments_before"))
    prefix = seg.join(earlier, [key, _SEG], "left").select(
        key, order, F.greatest(F.col("_inside_before"), F.col("_segments_before")).alias(out)
    )
    return df.join(prefix, [key, order], "left")


def running_max(df: DataFrame, key: str, order: str, columns: list[str], rows_per_segment: int = 1_000_000) -> DataFrame:
    """Turn each of ``columns`` into its largest value up to and including the row, within the key.

    ``order`` must be unique within a key and non-NULL. NULLs are passed over, so a struct that starts
    with ``order`` is carried forward to the rows that have none.
    """
    seg = with_segments(df, order, rows_per_segment)
    inside = Window.partitionBy(key, _SEG).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumns({c: F.max(c).over(inside) for c in columns})
    across = Window.partitionBy(key).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    tops = seg.groupBy(key, _SEG).agg(*[F.max(c).alias(c) for c in columns])
    earlier = tops.select(key, _SEG, *[F.max(c).over(across).alias(f"_earlier_{c}") for c in columns])
    joined = seg.join(earlier, [key, _SEG], "left")
    return joined.select(*[F.greatest(c, f"_earlier_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])
