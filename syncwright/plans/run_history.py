"""Backfills of the account and client propagation: what a run on each past day would have done.

The runs are not repeated one after the other. Both replicas are followed as periods
(``operators.versions``), and sizes, missing owners and differences per day come from where periods
start and end. What is written for a day is only what changed on it.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from syncwright.operators.changes import distinct_changes
from syncwright.operators.versions import FROM, PRESENT, TO, daily_changes, daily_states, differences, running_count, unreferenced
from syncwright.plans import accounts as acc
from syncwright.plans import holders as hold
from syncwright.plans.context import RunContext
from syncwright.session import job_folder
from syncwright.sources.layers import REMOVED, LayeredTable
from syncwright.sources.runs import RunStore
from syncwright.sources.schemas import ACCOUNT_REPORT
from syncwright.sources.tables import read_table, read_tables, written

COMMIT_DAY = "commit_time"
ARRIVAL_DAY = "arrival_time"


def _day(column: str) -> Column:
    return F.col(column).cast("date")


def _run_id(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd").alias("run_id")


def client_states(start: DataFrame, feed: DataFrame, day: Column) -> DataFrame:
    """The client replica as periods (see ``daily_states``)."""
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in hold.FIELDS])
    return daily_states(start, feed, day, hold.KEY, image, from_last=hold.FIELDS)


def account_states(start: DataFrame, feed: DataFrame, day: Column) -> DataFrame:
    """The account replica as periods; changes with an invalid rate text don't count."""
    return daily_states(start, acc.accepted(feed), day, acc.KEY, acc.typed_image("after"), from_last=acc.MUTABLE, from_insert=acc.FROZEN)


def _store(spark: SparkSession, job: str, root: str, dest: str | None) -> RunStore:
    """The store under ``dest``, where published days stay as they are; without it, a new one for each call."""
    return RunStore(spark, dest or f"{job_folder(spark, job, root)}/{uuid.uuid4().hex}")


def _write_days(store: RunStore, outputs: dict[str, DataFrame], until: str | None, ctx: RunContext, gather: bool = True) -> None:
    """Write outputs by day, without days that are visible already, and make those up to ``until`` visible."""
    visible = store.committed_runs()
    days: dict[str, list[str]] = {}
    for name, df in outputs.items():
        for run_id in store.write_runs(name, df.where(~F.col("run_id").isin(visible)) if visible else df, gather):
            days.setdefault(run_id, []).append(name)
    store.commit_runs({run_id: names for run_id, names in days.items() if until and run_id <= until}, ctx.now)


def _layers(states: DataFrame, key: str) -> DataFrame:
    """Changed rows by day, as the layers that ``LayeredTable`` reads."""
    changes = daily_changes(states, key)
    return changes.select(_run_id(F.col(FROM)), *[c for c in changes.columns if c not in (FROM, "op")], (F.col("op") == "DELETE").alias(REMOVED))


# ---------------------------------------------------------------------------
# One propagation run per day


def _span(spark: SparkSession, *feeds: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last commit of the feeds, as ``day``."""
    found = [f.agg(F.min(_day(COMMIT_DAY)), F.max(_day(COMMIT_DAY))).first() for f in feeds]
    ends = [d for span in found for d in span if d is not None]
    days = [min(ends) + timedelta(days=i) for i in range((max(ends) - min(ends)).days + 1)] if ends else []
    return spark.createDataFrame([(d,) for d in days], "day date")


def run_history(days: DataFrame, totals: list[DataFrame], counts: list[DataFrame]) -> DataFrame:
    """One row per day: running ``totals``, and ``counts`` since the last day on which a run was published.

    Both hold (day, number) tables; a null day stands for what was there from the start. A run is
    published if the running total ``violations`` is 0. All tables have a row per day at most.
    """
    names = [t.columns[1] for t in totals + counts]
    table = days.select("day", *[F.lit(0).cast("long").alias(n) for n in names])
    for part in totals + counts:
        numbers = [(F.col(n) if n == part.columns[1] else F.lit(0)).cast("long").alias(n) for n in names]
        table = table.unionByName(part.select(F.coalesce("day", F.lit("0001-01-01").cast("date")).alias("day"), *numbers))
    upto = Window.orderBy("day")
    running = table.groupBy("day").agg(*[F.sum(n).alias(n) for n in names]).select("day", *[F.sum(n).over(upto).alias(n) for n in names])
    runs = running.join(days, "day", "left_semi").withColumn("published", F.col("violations") == 0)
    earlier = upto.rowsBetween(Window.unboundedPreceding, -1)
    taken = {t.columns[1]: F.last(F.when(F.col("published"), F.col(t.columns[1])), ignorenulls=True).over(earlier) for t in counts}
    return runs.select(_run_id(F.col("day")), *[(F.col(n) - F.coalesce(taken[n], F.lit(0)) if n in taken else F.col(n)).alias(n) for n in names], "published")


def propagation_run_history(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The propagation backfilled as one run per day from a fresh load: what each run wrote, and what blocked it.

    Replica layers, audits and rejected changes are written once, by the day of their commit. A
    published run makes all days since the last published one visible, with all outputs together; days
    after it stay hidden. ``owner_violations`` holds from when to when each account blocked the runs.
    With ``dest``, days that are visible there already are not written again.
    """
    clients, accounts, client_feed, account_feed = read_tables(spark, root, "holders", "accounts", "holder_feed", "account_feed")
    loaded = written(acc.clean_accounts(accounts).join(clients.select("client_id"), "client_id", "left_semi").select(*ACCOUNT_REPORT.columns), "loaded-accounts")
    client_periods = written(client_states(clients, client_feed, _day(COMMIT_DAY)), "client-periods")
    account_periods = written(account_states(loaded, account_feed, _day(COMMIT_DAY)), "account-periods")
    violations = written(unreferenced(account_periods, "client_id", client_periods, hold.KEY), "owner-violations")

    client_changes, account_changes = written(distinct_changes(client_feed), "client-changes"), written(distinct_changes(account_feed), "account-changes")
    kept = {
        "client_audit_rows": hold.audited_changes(client_changes),
        "account_audit_rows": acc.audited_changes(account_changes.where(acc.rates_valid())),
        "quarantined": account_changes.where(~acc.rates_valid()),
    }
    totals = [
        running_count(client_periods.where(PRESENT), F.lit(1), "client_rows"),
        running_count(account_periods.where(PRESENT), F.lit(1), "account_rows"),
        running_count(violations, F.lit(1), "violations"),
    ]
    counts = [changes.groupBy(_day(COMMIT_DAY).alias("day")).agg(F.count("*").alias(name)) for name, changes in kept.items()]
    history = written(run_history(_span(spark, client_feed, account_feed), totals, counts), "run-history")

    def by_day(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.join(changes.select(F.col("seq").alias("change_seq"), _run_id(F.col(COMMIT_DAY))), "change_seq")

    store = _store(spark, "propagation_run_history", root, dest)
    outputs = {
        "client_replica_layer": _layers(client_periods, hold.KEY),
        "account_replica_layer": _layers(account_periods, acc.KEY),
        "client_audit": by_day(hold.audit_rows(kept["client_audit_rows"], ctx), client_changes),
        "account_audit": by_day(acc.audit_rows(kept["account_audit_rows"], ctx), account_changes),
        "quarantine": kept["quarantined"].select("seq", acc.KEY, "op", F.lit("bad_rate").alias("reason"), _run_id(F.col(COMMIT_DAY))),
    }
    store.write("owner_violations", ctx.run_id, violations.select(acc.KEY, "client_id", F.col(FROM).alias("blocked_from"), F.col(TO).alias("blocked_to")))
    _write_days(store, outputs, history.where("published").agg(F.max("run_id")).first()[0], ctx)
    columns = ["run_id", "client_rows", "account_rows", *kept, "violations", "published"]
    return history.select(*columns)


# ---------------------------------------------------------------------------
# The account replica as layers, and corrections of its snapshots


def account_replica_layers(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """The account replica's changed rows by the day on which their changes arrived.

    Published as layers over ``account_report``; ``account_layer_table`` reads and compacts them.
    """
    start, feed = read_tables(spark, root, "account_report", "account_feed")
    states = written(account_states(start, feed, _day(ARRIVAL_DAY)), "account-periods")
    _write_days(_store(spark, "account_replica_layers", root, dest), {"replica_layer": _layers(states, acc.KEY)}, "9999-12-31", ctx)
    changes = daily_changes(states, acc.KEY)
    return changes.select(F.col(FROM).alias("layer_date"), acc.KEY, "op", *acc.FIELDS)


def account_layer_table(spark: SparkSession, root: str, dest: str) -> LayeredTable:
    """The replica that ``account_replica_layers`` published under ``dest``."""
    return LayeredTable(RunStore(spark, dest), "replica", read_table(spark, root, "account_report"), acc.KEY)


def account_snapshot_restatements(spark: SparkSession, root: str, ctx: RunContext = RunContext(), dest: str | None = None) -> DataFrame:
    """Per day, the accounts whose published snapshot row was wrong because changes arrived after the day's end.

    Only accounts with such changes are compared. The corrected snapshots of the affected days are
    written by ``snapshot_date``.
    """
    start, feed = read_tables(spark, root, "account_report", "account_feed")
    late = feed.where(_day(ARRIVAL_DAY) > _day(COMMIT_DAY)).select(acc.KEY).distinct()
    rows, changes = start.join(late, acc.KEY, "left_semi"), feed.join(late, acc.KEY, "left_semi").select(*feed.columns)
    known = account_states(rows, changes, F.greatest(_day(COMMIT_DAY), _day(ARRIVAL_DAY)))
    found = differences(known, account_states(rows, changes, _day(COMMIT_DAY)), acc.KEY)
    first, last = feed.agg(F.min(_day(COMMIT_DAY)), F.max(_day(COMMIT_DAY))).first()
    begin, end = F.coalesce(FROM, F.lit(first)), F.least(F.date_sub(TO, 1), F.lit(last))
    dated = found.where(begin <= end).withColumn("snapshot_date", F.explode(F.sequence(begin, end)))
    pairs = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in acc.FIELDS for side in ("before", "after")]
    restated = written(dated.select("snapshot_date", acc.KEY, "op", *pairs), "restatements")
    affected = F.broadcast(restated.select("snapshot_date").distinct())  # days at most, so the snapshots stay where they are
    corrected = acc.daily_replicas(start, feed).join(affected, "snapshot_date", "left_semi")
    outputs = {"snapshots": corrected.withColumn("run_id", _run_id(F.col("snapshot_date")))}
    _write_days(_store(spark, "account_snapshot_restatements", root, dest), outputs, "9999-12-31", ctx, gather=False)
    return restated
