"""Account replica maintenance from the account change feed, with its audit trail.

``account_feed`` is the largest table: every committed account change with before
and after images whose interest rate is raw text. A change is *accepted* when
both rate texts are valid (see ``functions.rates``); rejected changes are
quarantined and never reach replica or audit. Only interest_rate and
modified_date may change on an update; owner (client_id) and account_type come
from the account's last INSERT or, failing that, from the replica.

One account may receive a large share of the feed. Per-account reductions are
``max_by`` aggregates with partial aggregation, and ordered scans within an
account are split into segments (``operators.scan``), so that account never
lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.functions.compare import differs
from syncwright.functions.rates import check_rate, parse_rate, rate_text_valid
from syncwright.operators.changes import (
    DELETE,
    INSERT,
    UPDATE,
    apply_registers,
    change_registers,
    distinct_changes,
    image_consistent,
    snapshot_diff,
)
from syncwright.operators.clean import clean_rows
from syncwright.operators.dml import apply_defaults
from syncwright.operators.identity import assign_identity, next_identity_frame, number_rows
from syncwright.operators.merge import Insert, DeleteBySource, Update, merge, src, tgt
from syncwright.operators.scan import max_before_within_key, next_within_key
from syncwright.operators.versions import replicas_by_day
from syncwright.plans.context import REPLAY_AS_OF, SAMPLE_CLIENT, SAMPLE_RATE, RunContext, stamp
from syncwright.sources.schemas import ACCOUNT, ACCOUNT_AUDIT, ACCOUNT_REPORT
from syncwright.sources.tables import read_table

KEY = "account_number"
FIELDS = ["client_id", "account_type", "interest_rate", "modified_date"]
REPLICA_COLUMNS = ACCOUNT_REPORT.columns
MUTABLE = ["interest_rate", "modified_date"]
FROZEN = ["client_id", "account_type"]
# The legacy account audit trigger labels its rows 'U' in a CHAR(6) column.
AS_WRITTEN_ACTION = "U".ljust(6)


def rates_valid() -> Column:
    """Both images' rate texts are valid (NULL images count as valid)."""
    return rate_text_valid(F.col("before.interest_rate")) & rate_text_valid(F.col("after.interest_rate"))


def accepted_changes(feed: DataFrame) -> DataFrame:
    """One row per change (redeliveries collapse) whose rate texts are both valid."""
    return distinct_changes(feed).where(rates_valid())


def accepted(feed: DataFrame) -> DataFrame:
    """Changes with valid rate texts, redelivered copies still included.

    Enough for the replica: a copy has the same seq and images as the original, so
    the last-writer-wins registers ignore it, and the feed is never shuffled whole
    just to drop copies.
    """
    return feed.where(rates_valid())


def typed_image(side: str) -> Column:
    """An image struct with the rate read as DECIMAL(4,3); NULL when the image is NULL."""
    return F.when(
        F.col(side).isNotNull(),
        F.struct(
            F.col(f"{side}.client_id").alias("client_id"),
            F.col(f"{side}.account_type").alias("account_type"),
            parse_rate(F.col(f"{side}.interest_rate")).alias("interest_rate"),
            F.col(f"{side}.modified_date").alias("modified_date"),
        ),
    )


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_feed")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return accepted_changes(_feed(spark, root))


# ---------------------------------------------------------------------------
# Staging and quarantine


def staged_changes(changes: DataFrame) -> DataFrame:
    """Accepted changes as flat typed columns, rates as DECIMAL(4,3)."""
    cols = [F.col("seq"), F.col("op"), F.col(KEY)]
    for side in ("before", "after"):
        image = typed_image(side)
        cols += [image[f].alias(f"{side}_{f}") for f in FIELDS]
    return changes.select(*cols, "commit_time", "arrival_time")


def quarantine_reasons(changes: DataFrame) -> DataFrame:
    """Changes that cannot be applied: images not fitting the op, or an invalid rate text."""
    reason = F.when(~image_consistent(F.col("op"), F.col("before"), F.col("after")), "bad_image").when(
        ~rates_valid(), "bad_rate"
    )
    return changes.select("seq", KEY, "op", reason.alias("reason")).where(F.col("reason").isNotNull())


def account_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Account changes rejected before they reach replica or audit, with the first failing rule."""
    return quarantine_reasons(distinct_changes(_feed(spark, root)))


# ---------------------------------------------------------------------------
# Replica


def registers(changes: DataFrame) -> DataFrame:
    """Per account: last accepted change and last INSERT, as last-writer-wins registers."""
    return change_registers(changes, KEY, typed_image("after"))


def replica_from_registers(start: DataFrame, regs: DataFrame) -> DataFrame:
    return apply_registers(start, regs, KEY, from_last=MUTABLE, from_insert=FROZEN)


def replica_after(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The account replica after accepted changes: rate and date from the last change,
    owner and type from the last INSERT or the replica; a final DELETE removes."""
    return replica_from_registers(start, registers(changes))


def account_replica_apply(spark: SparkSession, root: str) -> DataFrame:
    """The account replica brought up to date from the whole account feed."""
    return replica_after(read_table(spark, root, "account_report"), accepted(_feed(spark, root)))


def account_replica_as_of(spark: SparkSession, root: str, as_of: datetime = REPLAY_AS_OF) -> DataFrame:
    """The account replica as it stood at ``as_of``: only changes committed by then count."""
    changes = accepted(_feed(spark, root)).where(F.col("commit_time") <= stamp(as_of))
    return replica_after(read_table(spark, root, "account_report"), changes)


def daily_replicas(start: DataFrame, feed: DataFrame) -> DataFrame:
    """One account replica per calendar day of the feed's span, computed in one pass."""
    return replicas_by_day(start, accepted(feed), feed, KEY, typed_image("after"), from_last=MUTABLE, from_insert=FROZEN)


# ---------------------------------------------------------------------------
# Audit


def audit_rows(changes: DataFrame, ctx: RunContext, action: Column | None = None) -> DataFrame:
    """Account audit rows, numbered 1.. in seq order; owner and type from after, or before on delete."""
    after, before = typed_image("after"), typed_image("before")
    carried = F.when(F.col("op") == DELETE, before).otherwise(after)
    rows = changes.select(
        F.col("seq").alias("change_seq"),
        F.col(KEY),
        carried["client_id"].alias("client_id"),
        carried["account_type"].alias("account_type"),
        after["interest_rate"].alias("new_interest_rate"),
        before["interest_rate"].alias("old_interest_rate"),
        (F.col("op") if action is None else action).alias("action"),
        ctx.now_col.alias("action_time"),
    )
    return assign_identity(rows, "audit_pk", ["change_seq"], start=1).select(*ACCOUNT_AUDIT.fieldNames())


def audited_changes(changes: DataFrame) -> DataFrame:
    """Inserts, deletes and updates whose rate changes (numeric, null-safe)."""
    rate_changed = differs(parse_rate(F.col("before.interest_rate")), parse_rate(F.col("after.interest_rate")))
    return changes.where(F.col("op").isin(INSERT, DELETE) | ((F.col("op") == UPDATE) & rate_changed))


def account_change_audit(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """Audit trail of accepted account changes: inserts, deletes and rate-changing updates."""
    return audit_rows(audited_changes(_accepted(spark, root)), ctx)


def owner_kept() -> Column:
    """An update that keeps the (non-NULL) owner."""
    return F.col("before.client_id").isNotNull() & (F.col("before.client_id") == F.col("after.client_id"))


def account_audit_as_written(spark: SparkSession, root: str, ctx: RunContext = RunContext()) -> DataFrame:
    """The legacy account audit trigger: every owner-preserving update, changed or not."""
    changes = _accepted(spark, root)
    updates = changes.where((F.col("op") == UPDATE) & owner_kept())
    return audit_rows(updates, ctx, action=F.lit(AS_WRITTEN_ACTION))


def replica_as_written(start: DataFrame, changes: DataFrame) -> DataFrame:
    """The legacy account trigger over the updates.

    An update copies rate and modified_date only if it keeps the owner and the
    replica row still has the update's old owner and type; among matching updates
    the one with the largest seq wins. Nothing is inserted or deleted. Updates are
    first reduced per (account, old owner, old type), so a hot account is one
    partial row per task before the join.
    """
    updates = changes.where((F.col("op") == UPDATE) & owner_kept() & F.col("before.account_type").isNotNull())
    latest = updates.groupBy(
        F.col(KEY), F.col("before.client_id").alias("client_id"), F.col("before.account_type").alias("account_type")
    ).agg(F.max_by(typed_image("after"), F.col("seq")).alias("_after"), F.lit(True).alias("_touched"))
    joined = start.join(latest, [KEY, "client_id", "account_type"], "left")
    touched = F.col("_touched").isNotNull()
    return joined.select(
        KEY,
        "client_id",
        "account_type",
        *[F.when(touched, F.col(f"_after.{c}")).otherwise(F.col(c)).alias(c) for c in MUTABLE],
    )


def account_replica_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The account replica after the legacy trigger's update branch over the feed."""
    return replica_as_written(read_table(spark, root, "account_report"), accepted(_feed(spark, root)))


# ---------------------------------------------------------------------------
# History, lateness, immutable columns


def rate_history(changes: DataFrame) -> DataFrame:
    """Versions of each account: valid from a change's commit until the next change's."""
    base = changes.select(KEY, "seq", "op", typed_image("after").alias("img"), "commit_time")
    with_next = next_within_key(base, KEY, "seq", "commit_time", "valid_to")
    return with_next.where(F.col("op").isin(INSERT, UPDATE)).select(
        F.col("seq").alias("change_seq"),
        KEY,
        F.col("commit_time").alias("valid_from"),
        "valid_to",
        F.col("img.client_id").alias("client_id"),
        F.col("img.account_type").alias("account_type"),
        F.col("img.interest_rate").alias("interest_rate"),
    )


def account_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each account's rate, owner and type over the feed's span."""
    return rate_history(_accepted(spark, root))


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes that landed after a newer change (larger seq) of the same account had landed.

    overtaken_by: the largest seq among changes of the account that arrived strictly
    earlier; the change is late exactly when that exceeds its own seq.
    """
    base = changes.select("seq", KEY, "commit_time", "arrival_time")
    scanned = max_before_within_key(base, KEY, "arrival_time", "seq", "overtaken_by")
    return scanned.where(F.col("overtaken_by") > F.col("seq")).select("seq", KEY, "commit_time", "arrival_time", "overtaken_by")


def late_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Account changes that arrived after a newer change of the same account."""
    return late_changes(distinct_changes(_feed(spark, root)))


def immutable_updates(changes: DataFrame) -> DataFrame:
    """Updates that change the owner or the type, one row per change and column."""
    updates = changes.where(F.col("op") == UPDATE)
    pairs = []
    for column in FROZEN:
        before, after = F.col(f"before.{column}"), F.col(f"after.{column}")
        pairs.append(
            F.struct(
                F.lit(column).alias("column_name"),
                before.cast("string").alias("before_value"),
                after.cast("string").alias("after_value"),
                differs(before, after).alias("_differs"),
            )
        )
    exploded = updates.select("seq", KEY, F.explode(F.array(*pairs)).alias("d"))
    return exploded.where(F.col("d._differs")).select("seq", KEY, "d.column_name", "d.before_value", "d.after_value")


def forbidden_account_updates(spark: SparkSession, root: str) -> DataFrame:
    """Account updates that change owner or type, which only the replica's rules forbid."""
    return immutable_updates(distinct_changes(_feed(spark, root)))


# ---------------------------------------------------------------------------
# Snapshot comparison and resync


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Source accounts with repeats counted once and conflicting account numbers dropped."""
    return clean_rows(accounts, [KEY])


def account_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Drift between the account source and its replica, as a change feed."""
    new = clean_accounts(read_table(spark, root, "accounts"))
    return snapshot_diff(read_table(spark, root, "account_report"), new, KEY, FIELDS)


def snapshot_sync(replica: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resync a replica from a clean source snapshot; only rate and date update, owners are required."""
    changed = differs(tgt("interest_rate"), src("interest_rate")) | differs(tgt("modified_date"), src("modified_date"))
    result = merge(
        replica,
        accounts,
        [KEY],
        matched=[Update({c: src(c) for c in MUTABLE}, when=changed)],
        not_matched=[Insert(when=src("client_id").isNotNull())],
        not_matched_by_source=[DeleteBySource()],
    )
    return result.table


def account_snapshot_sync(spark: SparkSession, root: str) -> DataFrame:
    """The account replica resynchronized from the full source snapshot."""
    return snapshot_sync(read_table(spark, root, "account_report"), clean_accounts(read_table(spark, root, "accounts")))


def update_rate(accounts: DataFrame, client_id: int, rate_text: str) -> DataFrame:
    """UPDATE ... SET interest_rate = rate WHERE client_id = client: one projection, no row lost."""
    rate = F.lit(rate_text).cast("decimal(4,3)")
    hit = F.coalesce(F.col("client_id") == F.lit(client_id), F.lit(False))
    return accounts.select(
        *[F.when(hit, rate).otherwise(F.col(c)).alias(c) if c == "interest_rate" else F.col(c) for c in accounts.columns]
    )


def update_rate_where(spark: SparkSession, root: str, client_id: int = SAMPLE_CLIENT, rate_text: str = SAMPLE_RATE) -> DataFrame:
    """The accounts after setting one client's interest rate, as the sample statement does."""
    return update_rate(read_table(spark, root, "accounts"), client_id, rate_text)


# ---------------------------------------------------------------------------
# New accounts


def opened_accounts(accounts: DataFrame, clients: DataFrame, account_type: str, rate_text: str, ctx: RunContext) -> DataFrame:
    """One new account per client, numbered on from the largest account number.

    The rows name only client, type and rate; number and modified date are filled in. A type longer
    than declared or a rate that isn't a DECIMAL(4,3) is an error before anything is computed.
    """
    longest = ACCOUNT.max_lengths["account_type"]
    if len(account_type) > longest:
        raise ValueError(f"account type {account_type!r} is longer than {longest} characters")
    check_rate(rate_text)
    partial = clients.select("client_id", F.lit(account_type).alias("account_type"), parse_rate(F.lit(rate_text)).alias("interest_rate"))
    completed = apply_defaults(partial, ACCOUNT.schema, {"modified_date": ctx.now_col})
    return number_rows(completed.drop(KEY), KEY, start=next_identity_frame(accounts, KEY)).select(*ACCOUNT.columns)
