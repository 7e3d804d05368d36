"""Propagation runs: both replicas maintained from their feeds, audited and cross-checked.

A run reads each feed once, applies it to its replica, appends the audit rows and
records violations, then publishes everything for its run id together. The
account run also checks that every account replica row's owner exists in the new
client replica and publishes nothing if one does not.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.plans import accounts as acc
from syncwright.plans import holders as hold
from syncwright.plans.context import RunContext
from syncwright.plans.jobs import run_store
from syncwright.sources.runs import publish
from syncwright.sources.schemas import ACCOUNT_REPORT, HOLDER_REPORT
from syncwright.sources.tables import read_table


def client_replica(spark: SparkSession, root: str) -> DataFrame:
    return hold.replica_after(read_table(spark, root, "holder_report"), read_table(spark, root, "holder_feed"))


def account_replica(spark: SparkSession, root: str) -> DataFrame:
    return acc.replica_after(read_table(spark, root, "account_report"), acc.accepted(read_table(spark, root, "account_feed")))


def orphaned_accounts(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Account replica rows whose owner is absent from the client replica (a missing owner included)."""
    return accounts.select("account_number", "client_id").join(clients.select("client_id"), "client_id", "left_anti").select(
        "account_number", "client_id"
    )


def replica_integrity_after_propagation(spark: SparkSession, root: str) -> DataFrame:
    """After both propagations, account replica rows whose owner is not in the client replica."""
    return orphaned_accounts(account_replica(spark, root), client_replica(spark, root))


def account_counts(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per client: accounts in the account replica and how many carry a rate.

    Accounts are counted per owner before the join (partial aggregation), so a
    client owning many accounts adds one row per task, not one per account.
    """
    per_owner = accounts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("interest_rate").alias("rated_accounts")
    )
    joined = clients.select("client_id", "last_name", "first_name").join(per_owner, "client_id", "left")
    return joined.select(
        "client_id",
        "last_name",
        "first_name",
        F.coalesce(F.col("accounts"), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.col("rated_accounts"), F.lit(0)).cast("long").alias("rated_accounts"),
    )


def client_account_counts(spark: SparkSession, root: str) -> DataFrame:
    """After propagation, each client's number of accounts and of rated accounts in the replicas."""
    return account_counts(client_replica(spark, root), account_replica(spark, root))


def holder_propagation(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """One client propagation run; returns the client replica published for ``ctx.run_id``.

    Deletes of clients that still own accounts are written as violations but applied,
    since the source committed them.
    """
    store = run_store(spark, "holder_propagation", root, dest)
    if store.is_committed(ctx.run_id):
        return store.read("replica", ctx.run_id, HOLDER_REPORT.schema)
    # Audit and delete check both read the deduplicated feed; keep it for the run.
    changes = hold.holder_changes(read_table(spark, root, "holder_feed")).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {
        "audit": hold.audit_rows(hold.audited_changes(changes), ctx),
        "delete_violations": hold.forbidden_deletes(changes, read_table(spark, root, "accounts")),
        "replica": hold.replica_after(read_table(spark, root, "holder_report"), read_table(spark, root, "holder_feed")),
    }
    try:
        return publish(store, ctx.run_id, outputs, ctx.now)["replica"]
    finally:
        changes.unpersist()


def account_propagation(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """One account propagation run; returns the account replica of ``ctx.run_id``.

    Rejected changes are quarantined; the run commits only when every replica
    owner exists in the client replica, otherwise the written outputs stay
    unpublished and the violations say why.
    """
    store = run_store(spark, "account_propagation", root, dest)
    if store.is_committed(ctx.run_id):
        return store.read("replica", ctx.run_id, ACCOUNT_REPORT.schema)
    feed = read_table(spark, root, "account_feed")
    # Quarantine and audit both read the deduplicated feed; keep it for the run.
    distinct = acc.distinct_changes(feed).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = distinct.where(acc.rates_valid())
    replica = acc.replica_after(read_table(spark, root, "account_report"), acc.accepted(feed))
    rejected = distinct.where(~acc.rates_valid()).select("seq", acc.KEY, "op", F.lit("bad_rate").alias("reason"))
    outputs = {
        "quarantine": rejected,
        "audit": acc.audit_rows(acc.audited_changes(accepted), ctx),
        "replica": replica,
    }
    staged = {}
    try:
        for name, df in outputs.items():
            staged[name] = store.write(name, ctx.run_id, df)
    finally:
        distinct.unpersist()
    violations = store.write("owner_violations", ctx.run_id, orphaned_accounts(staged["replica"], client_replica(spark, root)))
    if violations.isEmpty():
        store.commit(ctx.run_id, list(outputs) + ["owner_violations"], ctx.now)
    return staged["replica"]


PROPAGATION_OUTPUTS = (
    "holder_audit",
    "holder_delete_violations",
    "holder_replica",
    "account_quarantine",
    "account_audit",
    "account_replica",
    "owner_violations",
)


def propagate_changes(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> dict[str, DataFrame]:
    """Both propagations as one run: replicas, audits and violations of both feeds, published together.

    The account replica's owners are checked against the client replica of the
    same run, so the two published replicas are consistent with each other; any
    orphaned account blocks the whole run. Returns every output by name (the
    published ones for a committed run id).
    """
    store = run_store(spark, "propagate_changes", root, dest)
    if store.is_committed(ctx.run_id):
        attempt = store.committed_attempts()[ctx.run_id]
        return {name: spark.read.parquet(store.path(name, ctx.run_id, attempt)) for name in PROPAGATION_OUTPUTS}
    holder_feed = read_table(spark, root, "holder_feed")
    account_feed = read_table(spark, root, "account_feed")
    # Audits and quarantine read the deduplicated feeds more than once; keep them for the run.
    holder_changes = hold.holder_changes(holder_feed).persist(StorageLevel.MEMORY_AND_DISK)
    account_changes = acc.distinct_changes(account_feed).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = {
        "holder_audit": hold.audit_rows(hold.audited_changes(holder_changes), ctx),
        "holder_delete_violations": hold.forbidden_deletes(holder_changes, read_table(spark, root, "accounts")),
        "holder_replica": hold.replica_after(read_table(spark, root, "holder_report"), holder_feed),
        "account_quarantine": account_changes.where(~acc.rates_valid()).select("seq", acc.KEY, "op", F.lit("bad_rate").alias("reason")),
        "account_audit": acc.audit_rows(acc.audited_changes(account_changes.where(acc.rates_valid())), ctx),
        "account_replica": acc.replica_after(read_table(spark, root, "account_report"), acc.accepted(account_feed)),
    }
    written = {}
    try:
        for name, df in outputs.items():
            written[name] = store.write(name, ctx.run_id, df)
    finally:
        holder_changes.unpersist()
        account_changes.unpersist()
    written["owner_violations"] = store.write(
        "owner_violations", ctx.run_id, orphaned_accounts(written["account_replica"], written["holder_replica"])
    )
    if written["owner_violations"].isEmpty():
        store.commit(ctx.run_id, list(written), ctx.now)
    return written


def published_replicas(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Both replicas of one combined run, marking accounts without an owner and whether the run was published.

    A run with an account whose owner is missing publishes nothing, so readers keep both old replicas.
    """
    out = propagate_changes(spark, root, ctx, dest)
    clients, owned = out["holder_replica"], out["account_replica"]
    owners = clients.select(F.col("client_id").alias("owner_id"), F.lit(False).alias("missing"))
    nothing = F.lit(None)
    client_rows = clients.select(
        F.lit("client").alias("replica"), F.col("client_id").alias("record_id"), nothing.cast("long").alias("owner_id"), "last_name", "first_name",
        nothing.cast("string").alias("account_type"), nothing.cast("decimal(4,3)").alias("interest_rate"), "modified_date", F.lit(False).alias("owner_missing"),
    )
    account_rows = owned.withColumnRenamed("client_id", "owner_id").join(owners, "owner_id", "left").select(
        F.lit("account").alias("replica"), F.col("account_number").alias("record_id"), "owner_id", nothing.cast("string").alias("last_name"),
        nothing.cast("string").alias("first_name"), "account_type", "interest_rate", "modified_date", F.coalesce("missing", F.lit(True)).alias("owner_missing"),
    )
    return client_rows.unionByName(account_rows).withColumn("published", F.lit(out["owner_violations"].isEmpty()))
