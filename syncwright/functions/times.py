"""Timestamps as numbers that keep their order in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = 1_000_000


def micros(column: Column, dtype: T.DataType) -> Column:
    """Microseconds that order a timestamp column.

    A timestamp without a zone is counted from its date and clock fields. Casting it to an
    instant first would go through the session's zone, where clock changes disturb the order.
    """
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(column)
    seconds = F.unix_date(column.cast("date")).cast("long") * 86_400 + F.hour(column) * 3_600 + F.minute(column) * 60
    return seconds * MICROS + (F.date_part(F.lit("SECOND"), column) * MICROS).cast("long")
