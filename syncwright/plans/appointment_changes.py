"""The appointment report kept current from change feeds instead of full snapshots.

Between two days' extracts, feeds of appointment and customer changes say what happened. A report row
can only change if its appointment changed, or the customer of its appointment did. So the changed
appointments are joined to the customers, and the changed customers to the appointments; only the
report rows of these appointments are merged. All other rows are carried over without a comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.operators.changes import DELETE, INSERT, apply_registers, change_registers, snapshot_diff
from syncwright.operators.constraints import duplicate_keys
from syncwright.operators.identity import next_identity_frame
from syncwright.operators.merge import MergeResult
from syncwright.plans import appointments as appt
from syncwright.plans.context import RunContext
from syncwright.plans.jobs import afresh, run_daily_sync, run_store
from syncwright.sources.runs import RunStore, publish
from syncwright.sources.schemas import APPOINTMENT, APPOINTMENT_REPORT, CUSTOMER, DATE_AUDIT
from syncwright.sources.tables import read_table, read_tables, written

CUSTOMER_KEY = "customer_id"
APPOINTMENT_FIELDS = APPOINTMENT.columns[1:]
CUSTOMER_FIELDS = CUSTOMER.columns[1:]


def last_changes(feed: DataFrame, key: str | list[str], fields: list[str]) -> DataFrame:
    """Per key, the last change and the last INSERT by seq; repeated deliveries don't matter."""
    return change_registers(feed, key, F.struct(*[F.col(f"after.{f}").alias(f) for f in fields]))


@dataclass
class ChangedSource:
    """A source divided by what changed: the changed keys, their rows now, and the rows of all other keys."""

    keys: DataFrame
    rows: DataFrame
    others: DataFrame


def changed_source(start: DataFrame, changes: DataFrame, key: str, current: DataFrame | None = None) -> ChangedSource:
    """A source after its last changes (see ``last_changes``) since ``start``.

    A deleted key leaves. Other changed keys take the last image, if they are in ``start`` or were
    inserted; changes of unknown keys are ignored. If earlier runs have applied other keys' changes
    already, ``current`` holds the rows as they left them.
    """
    keys, fields = changes.select(key), [c for c in start.columns if c != key]
    rows = apply_registers(start.join(keys, key, "left_semi"), changes, key, from_last=fields)
    return ChangedSource(keys, rows, (start if current is None else current).join(keys, key, "left_anti").select(*start.columns))


@dataclass
class ReportDelta:
    """What source changes mean for the report.

    ``touched`` holds the ids of appointments that changed or whose customer did, ``view`` the report
    rows that the changed sources give for them.
    """

    touched: DataFrame
    view: DataFrame


def report_delta(appointments: ChangedSource, customers: ChangedSource) -> ReportDelta:
    """The part of the report that changes of clean appointments and of customers can affect.

    Changed appointments meet all customers; changed customers meet the other appointments.
    """
    of_changed_customers = appointments.others.join(customers.keys, CUSTOMER_KEY, "left_semi").select(*appointments.others.columns)
    view = appt.view_of_clean(appointments.rows, customers.others.unionByName(customers.rows))
    renamed = appt.view_of_clean(of_changed_customers, customers.rows)
    return ReportDelta(appointments.keys.unionByName(of_changed_customers.select(appt.KEY)), view.unionByName(renamed))


def merge_delta(report: DataFrame, delta: ReportDelta) -> tuple[DataFrame, MergeResult]:
    """The new report, and the merge of the rows that the delta touches."""
    touched, view = written(delta.touched, "touched-appointments"), written(delta.view, "touched-view")
    merged = appt.sync_as_specified(report.join(touched, appt.KEY, "left_semi"), view)
    untouched = report.join(touched, appt.KEY, "left_anti").select(*report.columns)
    return untouched.unionByName(merged.table), merged


def _feed_delta(appointments: DataFrame, customers: DataFrame, appointment_feed: DataFrame, customer_feed: DataFrame) -> ReportDelta:
    changed_appointments = written(last_changes(appointment_feed, appt.KEY, APPOINTMENT_FIELDS), "appointment-changes")
    changed_customers = written(last_changes(customer_feed, CUSTOMER_KEY, CUSTOMER_FIELDS), "customer-changes")
    return report_delta(
        changed_source(appointments, changed_appointments, appt.KEY), changed_source(customers, changed_customers, CUSTOMER_KEY)
    )


def run_incremental_sync(
    report: DataFrame,
    audit: DataFrame,
    appointments: DataFrame,
    customers: DataFrame,
    appointment_feed: DataFrame,
    customer_feed: DataFrame,
    store: RunStore,
    ctx: RunContext,
) -> DataFrame:
    """One run: the report after the feeds' changes, published with the audit rows they cause.

    ``report`` agrees with the clean ``appointments`` and ``customers``, as a sync leaves it.
    """
    if store.is_committed(ctx.run_id):
        return store.read("report", ctx.run_id, APPOINTMENT_REPORT.schema)
    new_report, merged = merge_delta(report, _feed_delta(appointments, customers, appointment_feed, customer_feed))
    outputs = {
        "audit": appt.date_audit_rows(merged.changes, next_identity_frame(audit, "log_id"), ctx),
        "report_key_violations": duplicate_keys(merged.table, [appt.KEY]),
        "report": new_report,
    }
    return publish(store, ctx.run_id, outputs, ctx.now, gates=("report_key_violations",))["report"]


def incremental_appointment_sync(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The report of the last full sync brought up to date from a day's appointment and customer changes.

    The full sync is published first, so the audit numbers of both runs follow each other.
    """
    store, full, ctx = run_store(spark, "incremental_appointment_sync", root, dest), afresh(ctx), afresh(ctx)
    extract, customers, audit = read_tables(spark, root, "appointments", "appt_customers", "date_audit")
    report = run_daily_sync(spark, extract, customers, read_table(spark, root, "appointment_report"), audit, store, full)
    clean, _ = appt.clean_appointments(extract)
    feeds = read_tables(spark, root, "appointment_feed", "appt_customer_feed")
    audit = audit.unionByName(store.read("audit", full.run_id, DATE_AUDIT.schema))
    return run_incremental_sync(report, audit, written(clean, "clean-appointments"), customers, *feeds, store, ctx)


def report_cutover_check(spark: SparkSession, root: str) -> DataFrame:
    """Where the report fed by changes differs from the report synced from the next day's snapshots.

    Both start from the same synced report; neither is published. One row per appointment that only
    one of them has or whose values differ, with the values of both.
    """
    clean, _ = appt.clean_appointments(read_table(spark, root, "appointments"))
    clean, customers = written(clean, "clean-appointments"), read_table(spark, root, "appt_customers")
    start = written(appt.sync_as_specified(read_table(spark, root, "appointment_report"), appt.view_of_clean(clean, customers)).table, "start-report")
    from_feeds, _ = merge_delta(start, _feed_delta(clean, customers, *read_tables(spark, root, "appointment_feed", "appt_customer_feed")))
    next_view = appt.source_view(*read_tables(spark, root, "appointments_next", "appt_customers_next"))
    from_snapshots = appt.sync_as_specified(start, next_view).table
    values = APPOINTMENT_REPORT.columns[1:]
    found = snapshot_diff(from_snapshots, from_feeds, appt.KEY, values)
    difference = F.when(F.col("op") == INSERT, "feed_only").when(F.col("op") == DELETE, "snapshot_only").otherwise("values")
    pairs = [F.col(f"{image}_{c}").alias(f"{side}_{c}") for c in values for image, side in (("before", "snapshot"), ("after", "feed"))]
    return found.select(appt.KEY, difference.alias("difference"), *pairs)
