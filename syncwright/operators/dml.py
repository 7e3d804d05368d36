"""Row-level statements as DataFrame transforms: each returns the table's next snapshot.

Plain Parquet tables have no UPDATE, DELETE or IDENTITY, so the statements the
source systems run are expressed here as functions from a snapshot (and the
statement's inputs) to the next snapshot:

* ``insert_values`` / ``insert_select``: append rows bound by column name, with
  omitted columns filled from declared defaults and an identity column numbered
  after the table's largest value;
* ``update_where`` / ``update_from``: one projection that assigns where a condition
  holds or where a joined source row exists; every other row stays;
* ``delete_where`` / ``delete_all``: keep the rows a condition does not select, or
  none, under the same schema.

Assignments in one statement see the row as it was before the statement, as SQL's
simultaneous assignment does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncwright.functions.compare import is_true
from syncwright.operators.identity import assign_identity, next_identity_frame


def apply_defaults(rows: DataFrame, schema: T.StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Complete rows to ``schema``: omitted columns take their default, or NULL.

    Only columns absent from ``rows`` are filled; an explicit NULL stays NULL,
    as a column default in SQL behaves.
    """
    cols = []
    for field in schema.fields:
        if field.name in rows.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def insert_select(
    target: DataFrame,
    rows: DataFrame,
    defaults: Mapping[str, Column] | None = None,
    identity: str | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """INSERT INTO target (columns of rows) SELECT ...: the target with the rows appended.

    Columns bind by name. With ``identity``, the appended rows are numbered after
    the target's largest value of that column, in ``order_by`` order (numbers of
    deleted rows are not reused, since the count starts from the maximum).
    """
    completed = apply_defaults(rows, target.schema, defaults or {})
    if identity is not None:
        start = next_identity_frame(target, identity)
        numbered = assign_identity(completed.drop(identity), identity, list(order_by or [c for c in rows.columns][:1]), start=start)
        completed = numbered.select(*target.columns)
    return target.unionByName(completed)


def insert_values(
    spark: SparkSession,
    target: DataFrame,
    columns: Sequence[str],
    values: Sequence[Sequence[object]],
    defaults: Mapping[str, Column] | None = None,
    identity: str | None = None,
) -> DataFrame:
    """INSERT INTO target (columns) VALUES (...), ...: literal rows bound by the column list.

    Values are cast to the target's declared types (a date or timestamp may be
    given as ISO text, a decimal as a number or text).
    """
    fields = [T.StructField(c, T.StringType()) for c in columns]
    literal = spark.createDataFrame([tuple(None if v is None else str(v) for v in row) for row in values], T.StructType(fields))
    typed = literal.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in columns])
    position = "_position"
    typed = typed.withColumn(position, F.monotonically_increasing_id())
    appended = insert_select(target.withColumn(position, F.lit(None).cast("long")), typed, defaults, identity, order_by=[position])
    return appended.drop(position)


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE target SET ... WHERE condition: rows where it is true take the assignments."""
    hit = is_true(condition)
    return target.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c) if c in assignments else F.col(c) for c in target.columns]
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """UPDATE target SET col = source.col ... FROM source WHERE target.on = source.on.

    ``assignments`` maps target columns to source columns. Target rows with a
    matching source row take the source values, NULLs included; other target rows
    stay, and source rows matching nothing are ignored. Source keys must be
    unique on ``on`` (as a derived table of a trigger is).
    """
    picked = source.select(*on, *[F.col(s).alias(f"_new_{t}") for t, s in assignments.items()], F.lit(True).alias("_matched"))
    joined = target.join(picked, list(on), "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        *[F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in target.columns]
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """DELETE FROM target WHERE condition: rows where it is true are removed."""
    return target.where(~is_true(condition))


def delete_all(target: DataFrame) -> DataFrame:
    """DELETE FROM target (or TRUNCATE): no rows, the same schema."""
    return target.where(F.lit(False))


def pad_char(column: Column, length: int) -> Column:
    """A CHAR(length) value: right-padded with spaces; longer values are not cut (check them first)."""
    return F.when(F.char_length(column) >= length, column).otherwise(F.rpad(column, length, " "))


def check_decimal_fit(df: DataFrame, key: str, column: str, precision: int, scale: int) -> DataFrame:
    """Rows whose non-NULL value does not fit DECIMAL(precision, scale) (out of range)."""
    fits = F.col(column).cast("string").try_cast(T.DecimalType(precision, scale))
    return df.where(F.col(column).isNotNull() & fits.isNull()).select(key, column)
