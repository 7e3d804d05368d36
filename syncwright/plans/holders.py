"""Client replica maintenance from the client change feed, with its audit trail.

``holder_feed`` records every committed change to a client as (seq, op, client_id,
before, after, commit_time, arrival_time); a redelivered change repeats its row
exactly. ``holder_report`` is the replica as last maintained, ``holders`` the source
snapshot. Names and modified_date may change; client_id identifies the row.

The ``*_as_written`` queries reproduce what the legacy per-statement triggers
do over the same feed, for comparison with the specified behaviour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.compare import differs
from syncwright.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    apply_registers,
    change_registers,
    distinct_changes,
    flatten_images,
    image_consistent,
    snapshot_diff,
)
from syncwright.operators.constraints import check_delete_restrict
from syncwright.operators.identity import assign_identity
from syncwright.operators.scan import next_within_key
from syncwright.operators.versions import replicas_by_day
from syncwright.plans.context import REPLAY_AS_OF, RunContext, stamp
from syncwright.sources.schemas import HOLDER_AUDIT, HOLDER_REPORT
from syncwright.sources.tables import read_table

KEY = "client_id"
FIELDS = ["last_name", "first_name", "modified_date"]
NAMES = ["last_name", "first_name"]
REPLICA_COLUMNS = HOLDER_REPORT.columns
MAX_NAME_LENGTH = 50
# The legacy update trigger labels its rows 'u' in a CHAR(6) column.
AS_WRITTEN_ACTION = "u".ljust(6)


def holder_changes(feed: DataFrame) -> DataFrame:
    """One row per client change (redeliveries collapse)."""
    return distinct_changes(feed)


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return holder_changes(read_table(spark, root, "holder_feed"))


def staged_changes(changes: DataFrame) -> DataFrame:
    """Changes as flat typed columns: before_* and after_* instead of the image structs."""
    return flatten_images(changes, KEY, FIELDS)


# ---------------------------------------------------------------------------
# Replica


def replica_after(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The client replica after the changes: last change by seq wins, deletes remove.

    Updates of clients found neither in ``start`` nor inserted are ignored.
    """
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in FIELDS])
    registers = change_registers(changes, KEY, image)
    return apply_registers(start, registers, KEY, from_last=FIELDS)


def holder_replica_apply(spark: SparkSession, root: str) -> DataFrame:
    """The client replica brought up to date from the whole client feed.

    The raw feed goes straight into the registers: a redelivered copy has the same
    seq and images, so it cannot change a last-writer-wins register.
    """
    return replica_after(read_table(spark, root, "holder_report"), read_table(spark, root, "holder_feed"))


def holder_replica_as_of(spark: SparkSession, root: str, as_of: datetime = REPLAY_AS_OF) -> DataFrame:
    """The client replica as it stood at ``as_of``: only changes committed by then count."""
    changes = read_table(spark, root, "holder_feed").where(F.col("commit_time") <= stamp(as_of))
    return replica_after(read_table(spark, root, "holder_report"), changes)


def daily_replicas(start: DataFrame, changes: DataFrame) -> DataFrame:
    """One client replica per calendar day of the changes' span, computed in one pass."""
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in FIELDS])
    return replicas_by_day(start, changes, changes, KEY, image, from_last=FIELDS)


# ---------------------------------------------------------------------------
# Audit


def audit_rows(changes: DataFrame, ctx: RunContext, action: Column | None = None) -> DataFrame:
    """Client audit rows for the given changes, numbered 1.. in seq order."""
    rows = changes.select(
        F.col("seq").alias("change_seq"),
        F.col(KEY),
        F.col("after.last_name").alias("new_last_name"),
        F.col("before.last_name").alias("old_last_name"),
        F.col("after.first_name").alias("new_first_name"),
        F.col("before.first_name").alias("old_first_name"),
        (F.col("op") if action is None else action).alias("action"),
        ctx.now_col.alias("action_time"),
    )
    return assign_identity(rows, "audit_pk", ["change_seq"], start=1).select(*HOLDER_AUDIT.fieldNames())


def audited_changes(changes: DataFrame) -> DataFrame:
    """Inserts, deletes and updates that change a name (exact, null-safe)."""
    name_changed = differs(F.col("before.last_name"), F.col("after.last_name")) | differs(
        F.col("before.first_name"), F.col("after.first_name")
    )
    return changes.where(F.col("op").isin(INSERT, DELETE) | ((F.col("op") == UPDATE) & name_changed))


def holder_change_audit(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Audit trail of client changes: inserts, deletes and name-changing updates."""
    return audit_rows(audited_changes(_changes(spark, root)), ctx)


def holder_audit_as_written(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """The legacy client audit trigger: every update logged, changed or not."""
    updates = _changes(spark, root).where(F.col("op") == UPDATE)
    return audit_rows(updates, ctx, action=F.lit(AS_WRITTEN_ACTION))


# ---------------------------------------------------------------------------
# The legacy replica trigger


def replica_as_written(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The legacy client trigger over the updates: copy names and date by client id.

    Inserts and deletes are ignored and no row is added or removed; each replica row
    with updates takes the after image of its latest one (by seq).
    """
    updates = changes.where(F.col("op") == UPDATE)
    latest = updates.groupBy(KEY).agg(
        F.max_by(F.col("after"), F.col("seq")).alias("_after"), F.lit(True).alias("_touched")
    )
    joined = start.join(latest, KEY, "left")
    touched = F.col("_touched").isNotNull()
    return joined.select(KEY, *[F.when(touched, F.col(f"_after.{f}")).otherwise(F.col(f)).alias(f) for f in FIELDS])


def holder_replica_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The client replica after the legacy trigger's update branch over the feed."""
    return replica_as_written(read_table(spark, root, "holder_report"), read_table(spark, root, "holder_feed"))


# ---------------------------------------------------------------------------
# Snapshots, history, feed quality


def holder_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """The change feed that takes the client replica to the client source snapshot."""
    return snapshot_diff(read_table(spark, root, "holder_report"), read_table(spark, root, "holders"), KEY, FIELDS)


def name_history(changes: DataFrame) -> DataFrame:
    """Versions of each client's names: valid from a change's commit until the next change's."""
    with_next = next_within_key(changes.select(KEY, "seq", "op", "after", "commit_time"), KEY, "seq", "commit_time", "valid_to")
    return with_next.where(F.col("op").isin(INSERT, UPDATE)).select(
        F.col("seq").alias("change_seq"),
        KEY,
        F.col("commit_time").alias("valid_from"),
        "valid_to",
        F.col("after.last_name").alias("last_name"),
        F.col("after.first_name").alias("first_name"),
    )


def holder_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each client's names over the feed's span."""
    return name_history(_changes(spark, root))


def quarantine_reasons(changes: DataFrame) -> DataFrame:
    """Changes whose images do not fit their op ('bad_image') or whose new names are too long ('too_long')."""
    too_long = (F.char_length(F.col("after.last_name")) > MAX_NAME_LENGTH) | (
        F.char_length(F.col("after.first_name")) > MAX_NAME_LENGTH
    )
    reason = F.when(~image_consistent(F.col("op"), F.col("before"), F.col("after")), "bad_image").when(
        F.coalesce(too_long, F.lit(False)), "too_long"
    )
    return changes.select("seq", KEY, "op", reason.alias("reason")).where(F.col("reason").isNotNull())


def holder_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Client changes flagged before they reach replica or audit."""
    return quarantine_reasons(_changes(spark, root))


def forbidden_deletes(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Client deletions the source's reference rule forbids: the client still owns accounts."""
    deletes = changes.where(F.col("op") == DELETE).select("seq", KEY)
    return check_delete_restrict(deletes, accounts, KEY, "account_number", label="owned_accounts").select(
        "seq", KEY, F.col("owned_accounts").cast("long")
    )


def check_delete_restrict_holders(spark: SparkSession, root: str) -> DataFrame:
    """Client deletions in the feed of clients that still own accounts."""
    return forbidden_deletes(_changes(spark, root), read_table(spark, root, "accounts"))
