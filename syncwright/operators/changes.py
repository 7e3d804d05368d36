"""Change feeds: deduplication, flattening, snapshot diffs and replica maintenance.

A change feed row is ``(seq, op, <key>, before, after, ...)`` with ``op`` one of
INSERT, UPDATE, DELETE and ``before``/``after`` the row images as structs.

Replica maintenance reduces each key's changes to a last-writer-wins register:
the image of the change with the largest ``seq`` and, separately, that of the last
INSERT. Taking a maximum is associative, commutative and idempotent, so

* the register of a whole feed equals the merge of the registers of any split of
  it into batches, in any arrival order;
* a redelivered change cannot alter the result;
* a late change never overwrites a newer one.

The registers are plain ``max_by`` aggregates with partial aggregation before the
shuffle, so a key carrying a third of the feed costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwright.functions.compare import any_differs

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change: redelivered copies (equal rows) count once."""
    return feed.distinct()


def image_consistent(op: Column, before: Column, after: Column) -> Column:
    """True when the images fit the operation (INSERT: after only, UPDATE: both, DELETE: before only)."""
    return (
        F.when(op == INSERT, before.isNull() & after.isNotNull())
        .when(op == UPDATE, before.isNotNull() & after.isNotNull())
        .when(op == DELETE, before.isNotNull() & after.isNull())
        .otherwise(F.lit(False))
    )


def flatten_images(feed: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Feed with ``before_<f>`` and ``after_<f>`` columns instead of the two structs."""
    cols = [F.col("seq"), F.col("op"), F.col(key)]
    for side in ("before", "after"):
        for f in fields:
            cols.append(F.col(f"{side}.{f}").alias(f"{side}_{f}"))
    cols += [F.col("commit_time"), F.col("arrival_time")]
    return feed.select(*cols)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, compared: Sequence[str]) -> DataFrame:
    """The change feed that takes ``old`` to ``new``: one row per inserted, deleted or changed key.

    Columns: key, op, then ``before_<c>`` and ``after_<c>`` per compared column.
    Comparison is exact and null-safe. One full outer join on the key.
    """
    o = old.select(key, *compared, F.lit(True).alias("_in_old")).alias("o")
    n = new.select(key, *compared, F.lit(True).alias("_in_new")).alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    changed = any_differs((F.col(f"o.{c}"), F.col(f"n.{c}")) for c in compared)
    op = F.when(in_new & ~in_old, INSERT).when(in_old & ~in_new, DELETE).when(changed, UPDATE)
    cols = [F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), op.alias("op")]
    for c in compared:
        cols += [F.col(f"o.{c}").alias(f"before_{c}"), F.col(f"n.{c}").alias(f"after_{c}")]
    return joined.select(*cols).where(F.col("op").isNotNull())


# ----------------------------------------------------------------------------
# Last-writer-wins registers


def change_registers(changes: DataFrame, key: str | Sequence[str], image: Column) -> DataFrame:
    """Per key: the last change (op and image) and the last INSERT's image, by seq.

    ``image`` is a struct Column built from the change row (usually the after image,
    possibly with converted fields). Output columns: key, last_seq, last (struct of
    op and image), insert_seq, inserted (image of the last INSERT, NULL if none).
    """
    is_insert = F.col("op") == INSERT
    insert_seq = F.when(is_insert, F.col("seq"))
    keys = [key] if isinstance(key, str) else list(key)
    return changes.groupBy(*keys).agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct(F.col("op").alias("op"), image.alias("image")), F.col("seq")).alias("last"),
        F.max(insert_seq).alias("insert_seq"),
        F.max_by(F.when(is_insert, image), insert_seq).alias("inserted"),
    )


def merge_registers(registers: DataFrame, key: str) -> DataFrame:
    """Combine registers of several batches (their union) into one per key."""
    return registers.groupBy(key).agg(
        F.max("last_seq").alias("last_seq"),
        F.max_by("last", "last_seq").alias("last"),
        F.max("insert_seq").alias("insert_seq"),
        F.max_by("inserted", "insert_seq").alias("inserted"),
    )


def replica_row(key, columns, types, from_last, from_insert, t, in_start, r_key) -> tuple[Column, list[Column]]:
    """(present, output columns) of a replica row from its start side ``t`` and register ``r``."""
    touched = r_key.isNotNull()
    has_insert = F.col("r.insert_seq").isNotNull()
    present = F.when(~touched, in_start).when(F.col("r.last.op") == DELETE, F.lit(False)).otherwise(in_start | has_insert)
    out = []
    for c in columns:
        if c == key:
            value = F.coalesce(t(key), r_key)
        elif c in from_last:
            value = F.when(touched, F.col(f"r.last.image.{c}")).otherwise(t(c))
        elif c in from_insert:
            value = F.when(has_insert, F.col(f"r.inserted.{c}")).otherwise(t(c))
        else:
            value = t(c)
        out.append(value.cast(types[c]).alias(c))
    return present, out


def apply_registers(
    start: DataFrame,
    registers: DataFrame,
    key: str,
    from_last: Sequence[str],
    from_insert: Sequence[str] = (),
) -> DataFrame:
    """The replica after applying per-key registers to ``start``.

    For a key with changes: absent if its last change is a DELETE; otherwise present
    when it is in ``start`` or has an INSERT. Columns in ``from_last`` come from the
    last change's image; columns in ``from_insert`` from the last INSERT's image, or
    from ``start`` when the key has no INSERT. Keys without changes keep their row;
    keys with neither a start row nor an INSERT are ignored.

    Rows of ``start`` meet their registers in a left join, and an anti join finds the
    registers of new keys. Neither join carries a hint: adaptive execution broadcasts
    the registers when their measured size allows, which spares the replica's shuffle
    in the left join, and otherwise shuffles both sides by key.
    """
    columns = start.columns
    types = {c: start.schema[c].dataType for c in columns}
    kept = start.alias("t").join(registers.alias("r"), F.col(f"t.{key}") == F.col(f"r.{key}"), "left")
    present, out = replica_row(
        key, columns, types, from_last, from_insert, lambda c: F.col(f"t.{c}"), F.lit(True), F.col(f"r.{key}")
    )
    existing = kept.where(present).select(*out)
    fresh = registers.where(F.col("insert_seq").isNotNull()).join(start.select(key), key, "left_anti").alias("r")
    present, out = replica_row(
        key, columns, types, from_last, from_insert, lambda c: F.lit(None).cast(types[c]), F.lit(False), F.col(f"r.{key}")
    )
    return existing.unionByName(fresh.where(present).select(*out))
