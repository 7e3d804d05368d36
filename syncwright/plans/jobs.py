"""Jobs that publish tables: the daily report sync, feed staging, reloads and copies.

Each job writes its outputs for one run id through a ``RunStore`` (per-run folders
plus a commit log) under ``dest``, which defaults to a folder inside the session's
``spark.checkpoint.dir``. A run becomes visible only when committed; rerunning a
committed run id returns its published result without writing, and rerunning an
unfinished one replaces only that run's own folders.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators.changes import distinct_changes
from syncwright.operators.constraints import duplicate_keys
from syncwright.operators.dml import delete_all
from syncwright.operators.identity import next_identity_frame, number_rows
from syncwright.operators.merge import MergeResult
from syncwright.plans import accounts as acc
from syncwright.plans import appointments as appt
from syncwright.plans import holders as hold
from syncwright.plans.context import NEW_ACCOUNT_RATE, NEW_ACCOUNT_TYPE, RELOAD_DATE, RunContext, stamp
from syncwright.session import job_folder
from syncwright.sources.runs import RunStore, publish
from syncwright.sources.schemas import ACCOUNT_REPORT, APPOINTMENT, APPOINTMENT_REPORT, DATE_AUDIT, HOLDER_REPORT
from syncwright.sources.tables import copy_to_namespace, read_table, read_tables


def run_store(spark: SparkSession, job: str, root: str, dest: str | None) -> RunStore:
    """The run store of ``job`` over ``root``: ``dest`` if given, else a folder in the checkpoint folder."""
    return RunStore(spark, dest or job_folder(spark, job, root))


# ---------------------------------------------------------------------------
# Daily appointment sync


def appointment_quarantine(
    appointments: DataFrame, customers: DataFrame, cleaned: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Appointment rows kept out of the report, with the reason.

    'null_key' and 'conflicting_copies' come from the cleaning rule (each distinct
    row listed once); 'unknown_customer' marks clean rows whose non-NULL customer
    does not exist. ``cleaned`` passes in an already computed cleaning result.
    """
    clean, rejected = cleaned or appt.clean_appointments(appointments)
    key = appt.KEY
    nulls = appointments.where(F.col(key).isNull()).distinct().withColumn("reason", F.lit("null_key"))
    conflicting_keys = rejected.where(F.col("reason") == "conflicting_copies").select(key)
    conflicting = (
        appointments.join(conflicting_keys, key, "left_semi").distinct().withColumn("reason", F.lit("conflicting_copies"))
    )
    orphans = (
        clean.where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select(*appointments.columns)
        .withColumn("reason", F.lit("unknown_customer"))
    )
    return nulls.unionByName(conflicting).unionByName(orphans)


def run_daily_sync(
    spark: SparkSession,
    appointments: DataFrame,
    customers: DataFrame,
    report: DataFrame,
    audit: DataFrame,
    store: RunStore,
    ctx: RunContext,
    also: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """One daily run: quarantine, specified sync, date audit, checks, then publish together.

    ``also`` names further outputs that the run publishes with these. Returns the run's report
    snapshot as published (or, if a check blocked the commit, as written for inspection).
    """
    schema = APPOINTMENT_REPORT.schema
    if store.is_committed(ctx.run_id):
        return store.read("report", ctx.run_id, schema)
    # The cleaning aggregate feeds both the view and the quarantine, and report,
    # audit and key check all derive from the one classified join: keep both for
    # the run instead of recomputing them (lost blocks recompute from lineage).
    clean, rejected = appt.clean_appointments(appointments)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    rejected = rejected.persist(StorageLevel.MEMORY_AND_DISK)
    merged = appt.sync_as_specified(report, appt.view_of_clean(clean, customers))
    classified = merged.classified.persist(StorageLevel.MEMORY_AND_DISK)
    result = MergeResult(classified=classified, columns=merged.columns, key=merged.key)
    try:
        first_log_id = next_identity_frame(audit, "log_id")
        new_report = result.table
        outputs = {
            **(also or {}),
            "quarantine": appointment_quarantine(appointments, customers, (clean, rejected)),
            "audit": appt.date_audit_rows(result.changes, first_log_id, ctx),
            "report_key_violations": duplicate_keys(new_report, [appt.KEY]),
            "report": new_report,
        }
        written = publish(store, ctx.run_id, outputs, ctx.now, gates=("report_key_violations",))
    finally:
        for kept in (classified, clean, rejected):
            kept.unpersist()
    return written["report"]


def daily_appointment_sync(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None, chain: bool = False) -> DataFrame:
    """The daily job over the tables under ``root``: the published report of run ``ctx.run_id``.

    The run starts from ``appointment_report``. With ``chain`` it starts from the report that was
    published last, if there is one, and numbers its audit rows after every published one.
    """
    store = run_store(spark, "daily_appointment_sync", root, dest)
    report = read_table(spark, root, "appointment_report")
    audit = read_table(spark, root, "date_audit")
    last = store.last_committed() if chain and not store.is_committed(ctx.run_id) else None
    if last:
        report = store.read("report", last, APPOINTMENT_REPORT.schema)
        audit = audit.unionByName(store.read_published("audit", DATE_AUDIT.schema).drop("run_id"))
    return run_daily_sync(
        spark,
        read_table(spark, root, "appointments"),
        read_table(spark, root, "appt_customers"),
        report,
        audit,
        store,
        ctx,
    )


def consecutive_daily_syncs(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The audit rows of the daily job on two days, the second starting from what the first published.

    ``ctx`` is the first day's; the second runs a day later under its own run id. Days that are
    already published are read, not run again.
    """
    store = run_store(spark, "consecutive_daily_syncs", root, dest)
    report, audit = read_tables(spark, root, "appointment_report", "date_audit")
    days = []
    for day, tables in enumerate([("appointments", "appt_customers"), ("appointments_next", "appt_customers_next")]):
        today = replace(ctx, now=ctx.now + timedelta(days=day), run_id=f"{ctx.run_id}-day-{day + 1}")
        report = run_daily_sync(spark, *read_tables(spark, root, *tables), report, audit, store, today)
        rows = store.read("audit", today.run_id, DATE_AUDIT.schema)
        audit = audit.unionByName(rows)
        days.append(rows.select("log_id", F.lit(day + 1).alias("sync_day"), *DATE_AUDIT.columns[1:]))
    return days[0].unionByName(days[1])


def afresh(ctx: RunContext) -> RunContext:
    """The same run parameters under an id of their own: the job reads its input anew on every call."""
    return replace(ctx, run_id=f"{ctx.run_id}-{uuid.uuid4().hex}")


def truncate_reload_report(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Rebuild the report from scratch: one publication replaces all its rows by today's view."""
    store, ctx = run_store(spark, "truncate_reload_report", root, dest), afresh(ctx)
    schema = APPOINTMENT_REPORT.schema
    view = appt.appointment_source_view(spark, root).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    written = publish(
        store,
        ctx.run_id,
        {"report_key_violations": duplicate_keys(view, [appt.KEY]), "report": view},
        ctx.now,
        gates=("report_key_violations",),
    )
    return written["report"]


def reload_appointments_and_sync(
    spark: SparkSession, root: str, date_text: str = RELOAD_DATE, ctx: RunContext = RunContext(), dest: str | None = None, chain: bool = False
) -> DataFrame:
    """Replace all appointments by one per customer on a given date, then bring report and audit in line.

    New appointments are numbered after the largest id in source and report, so ids of deleted ones
    aren't used again. A reload that is followed by deletions could still free its highest ids:
    with ``chain``, ids go on after those of every reload published under ``dest``. A text that is no
    date is an error before anything is written.
    """
    day = stamp(datetime.combine(date.fromisoformat(date_text), time()))
    store, ctx = run_store(spark, "reload_appointments_and_sync", root, dest), afresh(ctx)
    appointments, customers, report, audit = read_tables(spark, root, "appointments", "appt_customers", "appointment_report", "date_audit")
    used = appointments.select(appt.KEY).union(report.select(appt.KEY))
    if chain:
        used = used.union(store.read_published("appointments", APPOINTMENT.schema).select(appt.KEY))
        audit = audit.unionByName(store.read_published("audit", DATE_AUDIT.schema).drop("run_id"))
    rows = customers.select("customer_id", day.cast("date").alias("appointment_date"), day.alias("modified_date"))
    numbered = number_rows(rows, appt.KEY, start=next_identity_frame(used, appt.KEY))
    reloaded = delete_all(appointments).unionByName(numbered)
    return run_daily_sync(spark, reloaded, customers, report, audit, store, ctx, also={"appointments": reloaded})


# ---------------------------------------------------------------------------
# New accounts


def open_account_for_every_client(
    spark: SparkSession,
    root: str,
    account_type: str = NEW_ACCOUNT_TYPE,
    rate_text: str = NEW_ACCOUNT_RATE,
    ctx: RunContext = RunContext(),
    dest: str | None = None,
) -> DataFrame:
    """Insert an account for every client from partial rows; returns the inserted rows.

    The published accounts table holds all former rows unchanged, followed by the new ones.
    """
    accounts, clients = read_tables(spark, root, "accounts", "holders")
    opened = acc.opened_accounts(accounts, clients, account_type, rate_text, ctx)
    store, ctx = run_store(spark, "open_account_for_every_client", root, dest), afresh(ctx)
    return publish(store, ctx.run_id, {"inserted": opened, "accounts": accounts.unionByName(opened)}, ctx.now)["inserted"]


# ---------------------------------------------------------------------------
# Feed staging


def _staging(spark: SparkSession, job: str, root: str, staged: DataFrame, ctx: RunContext, dest: str | None) -> DataFrame:
    store, ctx = run_store(spark, job, root, dest), afresh(ctx)
    with_date = staged.withColumn("commit_date", F.to_date("commit_time"))
    publish(store, ctx.run_id, {"staging": with_date}, ctx.now, partition_by={"staging": ["commit_date"]})
    return store.read("staging", ctx.run_id, with_date.schema).drop("commit_date")


def holder_feed_staging(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The client feed loaded into a flat, duplicate-free staging table partitioned by commit date."""
    staged = hold.staged_changes(hold.holder_changes(read_table(spark, root, "holder_feed")))
    return _staging(spark, "holder_feed_staging", root, staged, ctx, dest)


def account_feed_staging(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Accepted account changes loaded into a flat, typed staging table partitioned by commit date."""
    staged = acc.staged_changes(acc.accepted_changes(read_table(spark, root, "account_feed")))
    return _staging(spark, "account_feed_staging", root, staged, ctx, dest)


def account_feed_quarantine_job(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Rejected account changes written to their own table for the run."""
    store, ctx = run_store(spark, "account_feed_quarantine", root, dest), afresh(ctx)
    rejected = acc.quarantine_reasons(distinct_changes(read_table(spark, root, "account_feed")))
    publish(store, ctx.run_id, {"quarantine": rejected}, ctx.now)
    return store.read("quarantine", ctx.run_id, rejected.schema)


# ---------------------------------------------------------------------------
# The legacy insert branch: append the whole source table


def _append_whole_source(spark, job, root, replica, source, key, schema, ctx, dest) -> DataFrame:
    store, ctx = run_store(spark, job, root, dest), afresh(ctx)
    appended = replica.select(*schema.fieldNames()).unionAll(source.select(*schema.fieldNames()))
    outputs = {"key_violations": duplicate_keys(appended, [key]), "replica": appended}
    return publish(store, ctx.run_id, outputs, ctx.now, gates=("key_violations",))["replica"]


def account_replica_insert_as_written(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The account replica after the legacy insert branch appends the whole source table.

    Duplicate and NULL keys are written as violations and block publishing.
    """
    return _append_whole_source(
        spark,
        "account_replica_insert_as_written",
        root,
        read_table(spark, root, "account_report"),
        read_table(spark, root, "accounts"),
        acc.KEY,
        ACCOUNT_REPORT.schema,
        ctx,
        dest,
    )


def holder_replica_insert_as_written(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The client replica after the legacy insert branch appends the whole client table."""
    return _append_whole_source(
        spark,
        "holder_replica_insert_as_written",
        root,
        read_table(spark, root, "holder_report"),
        read_table(spark, root, "holders"),
        hold.KEY,
        HOLDER_REPORT.schema,
        ctx,
        dest,
    )


# ---------------------------------------------------------------------------
# Copies and backfills


def cross_database_copy(spark: SparkSession, root: str, namespace: str = "syncwright_destination", dest: str | None = None) -> DataFrame:
    """Copy clients and accounts unchanged into the destination namespace; returns the accounts copy."""
    location = dest or job_folder(spark, "cross_database_copy", root)
    names = copy_to_namespace(
        spark,
        {"holders": read_table(spark, root, "holders"), "accounts": read_table(spark, root, "accounts")},
        namespace,
        location,
    )
    return spark.table(names["accounts"])


def account_replica_daily_snapshots(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Backfill one account replica snapshot per day of the feed's span, written per snapshot_date."""
    store, ctx = run_store(spark, "account_replica_daily_snapshots", root, dest), afresh(ctx)
    snapshots = acc.daily_replicas(read_table(spark, root, "account_report"), read_table(spark, root, "account_feed"))
    publish(store, ctx.run_id, {"snapshots": snapshots}, ctx.now, partition_by={"snapshots": ["snapshot_date"]})
    return store.read("snapshots", ctx.run_id, snapshots.schema).select(*snapshots.columns)


def holder_replica_daily_snapshots(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Backfill one client replica snapshot per day of the client feed's span, written per snapshot_date."""
    store, ctx = run_store(spark, "holder_replica_daily_snapshots", root, dest), afresh(ctx)
    snapshots = hold.daily_replicas(read_table(spark, root, "holder_report"), read_table(spark, root, "holder_feed"))
    publish(store, ctx.run_id, {"snapshots": snapshots}, ctx.now, partition_by={"snapshots": ["snapshot_date"]})
    return store.read("snapshots", ctx.run_id, snapshots.schema).select(*snapshots.columns)
