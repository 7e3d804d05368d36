"""How a keyed table changed from day to day, without a copy of it per day.

``daily_states`` turns a change feed into periods: each row holds from one day until another. Sizes,
missing references and differences per day follow from where periods start and end, so their cost
grows with the number of changes, not with days times rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.functions.compare import differs
from syncwright.operators.changes import DELETE, INSERT, UPDATE, change_registers, replica_row
from syncwright.sources.tables import written

FROM, TO, PRESENT = "_from", "_to", "_present"


def daily_states(
    start: DataFrame, changes: DataFrame, day: Column, key: str, image: Column, from_last: Sequence[str], from_insert: Sequence[str] = ()
) -> DataFrame:
    """Each key's row at the end of the days on which it had changes.

    Adds to the columns of ``start``: ``_from`` (the day, null for the start), ``_to`` (the next such
    day, null if there is none) and ``_present``; other columns are null while a key is absent. The
    row of a day is what ``apply_registers`` gives for all changes up to it, in any order of ``day``:
    changes count by seq. Changes are reduced per key and day before they are exchanged.
    """
    per_day = change_registers(changes.withColumn(FROM, day), [key, FROM], image)
    line = Window.partitionBy(key).orderBy(FROM)
    upto = line.rowsBetween(Window.unboundedPreceding, 0)
    registers = per_day.select(
        key,
        FROM,
        F.lead(FROM).over(line).alias(TO),
        (F.row_number().over(line) == 1).alias("first"),
        F.max("last_seq").over(upto).alias("last_seq"),
        F.max_by("last", "last_seq").over(upto).alias("last"),
        F.max("insert_seq").over(upto).alias("insert_seq"),
        F.max_by("inserted", "insert_seq").over(upto).alias("inserted"),
    )
    columns = start.columns
    types = {c: start.schema[c].dataType for c in columns}
    joined = start.alias("t").join(registers.alias("r"), F.col(f"t.{key}") == F.col(f"r.{key}"), "full_outer")
    started = F.col(f"t.{key}").isNotNull()
    present, values = replica_row(key, columns, types, from_last, from_insert, lambda c: F.col(f"t.{c}"), started, F.col(f"r.{key}"))
    row = [value if c == key else F.when(present, value).alias(c) for c, value in zip(columns, values)]
    state = F.struct(*row, F.col(f"r.{FROM}").alias(FROM), F.col(f"r.{TO}").alias(TO), present.alias(PRESENT))
    # The start row holds until the key's first day with changes.
    before = F.struct(*[F.col(f"t.{c}").alias(c) for c in columns], F.lit(None).cast("date").alias(FROM), F.col(f"r.{FROM}").alias(TO), F.lit(True).alias(PRESENT))
    states = F.when(started & F.col("r.first"), F.array(before, state)).otherwise(F.array(state))
    return joined.select(F.explode(states).alias("state")).select("state.*")


def replicas_by_day(
    start: DataFrame,
    changes: DataFrame,
    feed: DataFrame,
    key: str,
    image: Column,
    from_last: Sequence[str],
    from_insert: Sequence[str] = (),
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """One replica per calendar day of the feed's commit span, as ``apply_registers`` would give
    from the changes committed by the end of that day; adds a leading ``snapshot_date``.

    ``feed`` also holds the changes that were rejected: a day with nothing else has a snapshot too.

    The output is inherently days x replica rows. Periods are dealt to tasks by the rows that they
    will become, about ``rows_per_task`` each, so a task doesn't grow with the number of days or rows.
    """
    span = feed.agg(F.min(F.to_date("commit_time")).alias("first"), F.max(F.to_date("commit_time")).alias("last")).first()
    if span["first"] is None:
        return start.where(F.lit(False)).select(F.lit(None).cast("date").alias("snapshot_date"), *start.columns)
    begin, end = F.coalesce(FROM, F.lit(span["first"])), F.coalesce(F.date_sub(TO, 1), F.lit(span["last"]))
    states = daily_states(start, changes, F.to_date("commit_time"), key, image, from_last, from_insert)
    periods = written(states.where(F.col(PRESENT) & (begin <= end)).select(begin.alias(FROM), end.alias(TO), *start.columns), "replica-periods")
    rows = periods.agg(F.sum(F.date_diff(TO, FROM) + 1)).first()[0] or 0
    dealt = periods.repartition(max(1, math.ceil(rows / rows_per_task)), key, FROM)
    return dealt.select(F.explode(F.sequence(FROM, TO)).alias("snapshot_date"), *start.columns)


def daily_changes(states: DataFrame, key: str) -> DataFrame:
    """The days on which a key's row differs from that of the day before, from ``daily_states``.

    Columns: ``_from`` (the day), op, then the table's columns with the new row, null on DELETE.
    Comparison is exact, and two nulls are equal.
    """
    columns = [c for c in states.columns if c not in (key, FROM, TO, PRESENT)]
    changing = states.where(F.col(FROM).isNotNull() | F.col(TO).isNotNull())
    row = F.struct(PRESENT, *columns)
    earlier = F.lag(row).over(Window.partitionBy(key).orderBy(F.asc_nulls_first(FROM)))
    compared = changing.select("*", row.alias("_new"), earlier.alias("_old"))
    was_there = F.coalesce(F.col(f"_old.{PRESENT}"), F.lit(False))
    op = (
        F.when(F.col(PRESENT) & ~was_there, INSERT)
        .when(~F.col(PRESENT) & was_there, DELETE)
        .when(F.col(PRESENT) & differs(F.col("_old"), F.col("_new")), UPDATE)
    )
    return compared.where(F.col(FROM).isNotNull()).select(FROM, key, op.alias("op"), *columns).where("op IS NOT NULL")


def running_count(periods: DataFrame, count: Column, name: str) -> DataFrame:
    """(day, ``name``): how far the total of ``count`` over open periods rises or falls each day.

    Periods that are open from the start count under a null day.
    """
    ends = F.array(F.struct(F.col(FROM).alias("day"), count.alias("n")), F.struct(F.col(TO).alias("day"), (-count).alias("n")))
    events = periods.select(F.posexplode(ends).alias("end", "event")).where("end = 0 OR event.day IS NOT NULL")
    return events.groupBy("event.day").agg(F.sum("event.n").alias(name))


def _overlap(rows: DataFrame, start: str, end: str) -> DataFrame:
    """``rows`` cut to the part of their period that lies in another one, given by two more columns."""
    cut = rows.withColumn(FROM, F.greatest(FROM, start)).withColumn(TO, F.least(TO, end)).drop(start, end)
    return cut.where(F.col(FROM).isNull() | F.col(TO).isNull() | (F.col(FROM) < F.col(TO)))


def unreferenced(rows: DataFrame, reference: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Periods during which present ``rows`` refer to a parent that isn't there; null refers to none.

    Both sides come from ``daily_states``. Only parents that are absent at some time are joined by
    period. Their absences don't overlap, so each row counts once on each day.
    """
    present = rows.where(PRESENT)
    parent = F.col(parent_key).alias("_parent")
    gone = parents.where(~F.col(PRESENT)).select(parent, F.col(FROM).alias("_gone"), F.col(TO).alias("_back"))
    # A parent without a start row is absent until its first change.
    firsts = parents.groupBy(parent).agg(F.min(F.coalesce(FROM, F.lit("0001-01-01").cast("date"))).alias("_back"))
    unborn = firsts.where("_back > '0001-01-01'").select("_parent", F.lit(None).cast("date").alias("_gone"), "_back")
    absent = gone.unionByName(unborn)
    owned = present.join(absent, F.col(reference) == F.col("_parent")).drop("_parent")
    unknown = present.join(firsts, F.col(reference) == F.col("_parent"), "left_anti")
    return _overlap(owned, "_gone", "_back").unionByName(unknown)


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Periods during which two histories of a table give different rows for a key.

    Columns: key, ``_from``, ``_to``, op (INSERT: only ``new`` has the key), and the structs before and
    after. Both sides come from ``daily_states``; a key's periods cover all time on each side that has it.
    """
    columns = [c for c in old.columns if c not in (key, FROM, TO, PRESENT)]

    def side(states: DataFrame, name: str) -> DataFrame:
        first = states.groupBy(key).agg(F.min(F.coalesce(FROM, F.lit("0001-01-01").cast("date"))).alias(TO)).where(f"{TO} > '0001-01-01'")
        whole = states.unionByName(first.withColumn(PRESENT, F.lit(False)), allowMissingColumns=True)
        return whole.select(key, F.col(FROM).alias(f"{name}_from"), F.col(TO).alias(f"{name}_to"), F.when(F.col(PRESENT), F.struct(*columns)).alias(name))

    pairs = side(old, "before").join(side(new, "after"), key)
    periods = pairs.withColumnsRenamed({"before_from": FROM, "before_to": TO})
    op = F.when(F.col("before").isNull(), INSERT).when(F.col("after").isNull(), DELETE).otherwise(UPDATE)
    return _overlap(periods, "after_from", "after_to").where(differs(F.col("before"), F.col("after"))).withColumn("op", op)
